SELECT * FROM ${mart_salary_by_year}
