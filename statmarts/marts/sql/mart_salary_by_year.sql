SELECT yearid,
       count(DISTINCT playerid) AS players_with_salary,
       round(avg(salary)) AS avg_salary,
       round(min(salary)) AS min_salary,
       round(max(salary)) AS max_salary,
       round(avg(salary) / 1e4) / 100 AS avg_salary_millions
FROM salaries
GROUP BY yearid
