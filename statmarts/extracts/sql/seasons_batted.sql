SELECT playerid, count(DISTINCT yearid) AS seasons, count(*) AS lines FROM batting GROUP BY playerid
