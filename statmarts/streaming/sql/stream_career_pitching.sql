SELECT playerid, debut_year, final_year, seasons, wins, ip_outs, era FROM ${mart_career_pitching}
