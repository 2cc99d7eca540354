SELECT 'mart_team_wins_by_decade' AS table_name, 'mart' AS layer, count(*) AS row_count
FROM ${mart_team_wins_by_decade}
