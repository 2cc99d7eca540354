SELECT playerid, seasons, at_bats, hits, home_runs, batting_avg, last_load
FROM ${mart_career_batting}
JOIN (SELECT playerid, least(greatest(max(edition) - 2016, 0), 3) AS last_load
      FROM batting WHERE yearid >= 1950 GROUP BY playerid) USING (playerid)
