WITH years AS (SELECT * FROM ${mart_salary_by_year} WHERE yearid IS NOT NULL)
SELECT (SELECT format('{:,}', count(*)) FROM ${mart_career_batting}) AS qualified_batters,
       (SELECT player_name FROM ${mart_hr_leaders} WHERE rank = 1) AS hr_leader,
       (SELECT printf('$%.2fM', avg_salary_millions) FROM years
        ORDER BY yearid DESC LIMIT 1) AS latest_avg_salary,
       (SELECT format('{:,}', count(*)) FROM ${mart_hof_batters}) AS hof_batters,
       (SELECT player_name FROM ${mart_career_pitching}
        ORDER BY era NULLS FIRST, playerid LIMIT 1) AS era_leader,
       (SELECT min(yearid) || ' – ' || max(yearid) FROM years) AS salary_years
