SELECT playerid, min(yearid) AS first_year, max(yearid) AS last_year, min(salary) AS min_salary,
       max(salary) AS max_salary
FROM salaries
GROUP BY playerid
