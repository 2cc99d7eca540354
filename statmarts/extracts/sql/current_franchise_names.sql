SELECT franchid, decade, team_name
FROM ${mart_team_wins_by_decade}
QUALIFY decade = max(decade) OVER (PARTITION BY franchid)
