SELECT yearid, format('{:,}', count(*)) AS salary_rows,
       printf('$%.2fM', round(sum(salary) / 1e4) / 100) AS payroll
FROM salaries
GROUP BY yearid
