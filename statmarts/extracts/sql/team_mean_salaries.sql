SELECT teamid, yearid, avg(salary) AS avg_salary FROM salaries GROUP BY teamid, yearid
