SELECT playerid, teamid, yearid, round(salary) AS dollars FROM salaries
