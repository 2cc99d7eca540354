SELECT yearid,
       count(*) AS salary_rows,
       quantile_cont(salary, 0.5) AS median_salary,
       quantile_cont(salary, 0.9) AS p90_salary,
       quantile_cont(salary, 0.99) AS p99_salary,
       sum((2 * i - n - 1) * salary) / nullif(count(*) * sum(salary), 0) AS gini
FROM (SELECT yearid, salary, row_number() OVER (PARTITION BY yearid ORDER BY salary) AS i,
             count(*) OVER (PARTITION BY yearid) AS n
      FROM salaries WHERE yearid IS NOT NULL AND salary >= 0)
GROUP BY yearid
