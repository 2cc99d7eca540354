SELECT row_number() OVER (ORDER BY sum(so) DESC NULLS LAST, playerid NULLS FIRST) AS rank,
       playerid, sum(so)::BIGINT AS strikeouts
FROM pitching
GROUP BY playerid
