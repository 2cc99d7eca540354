SELECT playerid,
       round(((hits + doubles + 2 * triples + 3 * home_runs)
              / nullif(at_bats, 0))::DECIMAL(38, 12), 3)::DOUBLE AS slg
FROM ${batting_totals}
