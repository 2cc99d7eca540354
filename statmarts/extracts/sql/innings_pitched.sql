SELECT playerid, round(sum(ipouts) / 3, 1) AS innings_pitched FROM pitching GROUP BY playerid
