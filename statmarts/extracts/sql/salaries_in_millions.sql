SELECT playerid, teamid, yearid, round(salary / 1e4) / 100 AS salary_millions FROM salaries
