SELECT row_no, playerid, player_name, home_runs FROM ${export_marts_csv} WHERE row_no <= 15
