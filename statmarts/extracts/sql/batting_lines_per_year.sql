SELECT yearid, count(*) AS lines FROM batting GROUP BY yearid
