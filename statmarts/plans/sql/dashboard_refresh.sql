SELECT 'panel_salary_growth' AS panel, event AS label, yearid::DOUBLE AS x, avg_salary_millions AS y
FROM ${panel_salary_growth}
UNION ALL SELECT 'panel_hr_leaders', player_name, career_hr, row_no FROM ${panel_hr_leaders}
UNION ALL SELECT 'panel_era_leaders', player_name, era, row_no FROM ${panel_era_leaders}
UNION ALL SELECT 'panel_hof_scatter', label, career_hr, batting_avg FROM ${panel_hof_scatter}
UNION ALL SELECT 'panel_franchise_wins', label, decade, win_pct FROM ${panel_franchise_wins}
