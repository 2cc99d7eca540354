SELECT row_number() OVER (ORDER BY home_runs DESC NULLS LAST, playerid) AS row_no,
       playerid, player_name, at_bats, home_runs, batting_avg
FROM ${mart_career_batting}
