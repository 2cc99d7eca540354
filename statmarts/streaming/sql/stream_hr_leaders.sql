SELECT rank, playerid, player_name, career_hr, batting_avg, seasons
FROM ${mart_hr_leaders} JOIN (SELECT rank, playerid FROM ${career_hr_ranking}) USING (rank)
