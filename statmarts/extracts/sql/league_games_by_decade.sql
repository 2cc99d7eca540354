SELECT floor(yearid / 10)::BIGINT * 10 AS decade, lgid, sum(g)::BIGINT AS games,
       sum(r)::BIGINT AS runs
FROM teams
GROUP BY ALL
