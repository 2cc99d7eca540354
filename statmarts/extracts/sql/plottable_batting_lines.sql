SELECT playerid, yearid, teamid, stint, ab, h, hr FROM batting WHERE ab + h + hr IS NOT NULL
