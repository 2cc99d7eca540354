SELECT playerid, namefirst || ' ' || namelast AS player_name, inducted_year, yearid, ab, h, hr
FROM (SELECT playerid, min(yearid) AS inducted_year FROM ${player_inductions} GROUP BY playerid)
JOIN people USING (playerid)
LEFT JOIN batting USING (playerid)
