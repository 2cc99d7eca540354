SELECT row_number() OVER (ORDER BY rank DESC) AS row_no, rank, player_name, career_hr,
       CASE WHEN career_hr >= 700 THEN '700+ HR' ELSE '< 700 HR' END AS band
FROM ${mart_hr_leaders}
WHERE rank <= 15
