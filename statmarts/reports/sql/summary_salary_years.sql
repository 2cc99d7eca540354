SELECT yearid, avg_salary_millions, printf('$%.2fM', avg_salary_millions) AS salary_label
FROM ${mart_salary_by_year}
WHERE yearid IN (1985, 1995, 2005, 2016)
