SELECT playerid, yearid, teamid, stint, hr FROM batting WHERE yearid >= 1950 AND hr > 0
