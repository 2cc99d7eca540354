SELECT birthcountry, bats, count(*) AS players, sum(at_bats)::BIGINT AS at_bats,
       sum(home_runs)::BIGINT AS home_runs, max(home_runs) AS best_home_runs
FROM ${mart_career_batting} JOIN people USING (playerid)
GROUP BY birthcountry, bats
