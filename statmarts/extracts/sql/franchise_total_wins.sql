SELECT franchid, coalesce(sum(w), 0)::BIGINT AS total_wins
FROM teams
WHERE yearid >= 1900
GROUP BY franchid
