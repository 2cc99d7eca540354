SELECT row_number() OVER (ORDER BY rank DESC) AS row_no, rank, player_name, salary_millions
FROM ${mart_top_salaries}
WHERE rank <= 15
