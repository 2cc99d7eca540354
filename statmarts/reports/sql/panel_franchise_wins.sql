SELECT franchid,
       first_value(team_name) OVER (PARTITION BY franchid ORDER BY decade DESC) AS label,
       decade,
       win_pct
FROM ${mart_team_wins_by_decade}
WHERE decade >= 1950 AND franchid IN (SELECT franchid FROM ${top_franchises})
