SELECT 'mart_career_batting' AS table_name, count(*) AS row_count FROM ${mart_career_batting}
UNION ALL SELECT 'mart_hr_leaders', count(*) FROM ${mart_hr_leaders}
UNION ALL SELECT 'mart_salary_by_year', count(*) FROM ${mart_salary_by_year}
UNION ALL SELECT 'mart_top_salaries', count(*) FROM ${mart_top_salaries}
UNION ALL SELECT 'mart_team_wins_by_decade', count(*) FROM ${mart_team_wins_by_decade}
UNION ALL SELECT 'mart_hof_batters', count(*) FROM ${mart_hof_batters}
UNION ALL SELECT 'mart_career_pitching', count(*) FROM ${mart_career_pitching}
