SELECT playerid, round((hits / nullif(at_bats, 0))::DECIMAL(38, 12), 3)::DOUBLE AS batting_avg
FROM ${batting_totals}
