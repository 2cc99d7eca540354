SELECT playerid, yearid, votedby FROM halloffame WHERE inducted = 'Y' AND category = 'Player'
