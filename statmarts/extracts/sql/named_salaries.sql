SELECT playerid, yearid, teamid, salary, namefirst || ' ' || namelast AS player_name
FROM salaries JOIN people USING (playerid)
