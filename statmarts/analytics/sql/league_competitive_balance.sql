SELECT lgid, yearid, count(*) AS teams, stddev_pop(wins / (wins + losses)) AS win_pct_spread,
       win_pct_spread / (0.5 / sqrt(avg(wins + losses))) AS imbalance
FROM (SELECT lgid, yearid, teamid, max(w) AS wins, max(l) AS losses FROM teams GROUP BY ALL)
WHERE lgid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL
  AND wins >= 0 AND losses >= 0 AND wins + losses > 0
GROUP BY lgid, yearid
