SELECT playerid, player_name, era
FROM ${mart_career_pitching}
ORDER BY era NULLS FIRST, playerid
LIMIT 1
