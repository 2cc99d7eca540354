SELECT playerid, yearid, teamid, salary FROM salaries WHERE yearid IN (1985, 1995, 2005, 2016)
