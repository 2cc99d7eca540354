SELECT lgid, yearid, stat, playerid, namefirst || ' ' || namelast AS player_name,
       sum(amount)::BIGINT AS total,
       rank() OVER (PARTITION BY lgid, yearid, stat ORDER BY sum(amount) DESC) AS rank
FROM (UNPIVOT batting ON hr, h, rbi, sb INTO NAME stat VALUE amount) JOIN people USING (playerid)
WHERE lgid IS NOT NULL AND yearid IS NOT NULL
GROUP BY lgid, yearid, stat, playerid, namefirst, namelast
HAVING sum(amount) > 0
QUALIFY rank <= 3
