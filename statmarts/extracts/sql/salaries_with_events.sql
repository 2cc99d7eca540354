SELECT playerid, yearid, teamid, salary, event
FROM salaries LEFT JOIN ${panel_salary_growth} USING (yearid)
