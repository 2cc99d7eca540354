SELECT row_number() OVER (ORDER BY coalesce(sum(w), 0) DESC, franchid) AS rank,
       franchid,
       coalesce(sum(w), 0)::BIGINT AS total_wins
FROM teams
WHERE yearid >= 1950 AND franchid IS NOT NULL
GROUP BY franchid
ORDER BY rank
LIMIT 5
