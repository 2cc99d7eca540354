SELECT playerid, sum(ipouts)::BIGINT AS ip_outs, sum(er)::BIGINT AS earned_runs,
       sum(ipouts * league_rate) AS expected_runs,
       100 * sum(ipouts * league_rate) / nullif(sum(er), 0) AS era_index
FROM (SELECT *, sum(er) OVER league / sum(ipouts) OVER league AS league_rate
      FROM pitching
      WHERE yearid >= 1920 AND lgid IS NOT NULL AND ipouts > 0 AND er >= 0
      WINDOW league AS (PARTITION BY lgid, yearid))
JOIN people USING (playerid)
GROUP BY playerid
HAVING sum(ipouts) >= 3000
