SELECT playerid, yearid, teamid, stint,
       round((27 * er / nullif(ipouts, 0))::DECIMAL(38, 12), 2)::DOUBLE AS era,
       CASE WHEN era < 2.5 THEN '< 2.50' WHEN era < 3 THEN '2.50 – 3.00' ELSE '> 3.00' END AS band
FROM pitching
