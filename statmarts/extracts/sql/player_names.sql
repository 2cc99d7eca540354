SELECT playerid, namefirst || ' ' || namelast AS player_name FROM people
