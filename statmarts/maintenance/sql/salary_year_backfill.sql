SELECT yearid, players_with_salary, avg_salary, min_salary, max_salary,
       (SELECT count(*) FROM salaries
        WHERE edition > 2016 AND salaries.yearid IS NOT DISTINCT FROM mart.yearid) AS late_rows
FROM ${mart_salary_by_year} AS mart
