-- Home-run power of qualified hitters by country of birth and batting hand.
SELECT birthcountry,
       bats,
       count(*) AS players,
       sum(at_bats) AS at_bats,
       sum(home_runs) AS home_runs,
       max(home_runs) AS best_home_runs
FROM mart_career_batting
JOIN people USING (playerid)
GROUP BY birthcountry, bats
ORDER BY birthcountry, bats
