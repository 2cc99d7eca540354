SELECT playerid,
       round(((hits + walks) / nullif(at_bats + walks, 0))::DECIMAL(38, 12), 3)::DOUBLE AS obp
FROM ${batting_totals}
