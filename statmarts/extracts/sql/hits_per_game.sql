SELECT playerid, hits / nullif(games, 0) AS hits_per_game FROM ${batting_totals}
