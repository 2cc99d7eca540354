SELECT playerid, namefirst || ' ' || namelast AS player_name, sum(g)::BIGINT AS games,
       sum(gs)::BIGINT AS starts, sum(ipouts)::BIGINT AS ip_outs, sum(so)::BIGINT AS strikeouts,
       sum(bb)::BIGINT AS walks,
       round((sum(so) / nullif(sum(bb), 0))::DECIMAL(38, 12), 2)::DOUBLE AS k_bb
FROM pitching JOIN people USING (playerid)
WHERE yearid >= 1920
GROUP BY playerid, namefirst, namelast
HAVING sum(ipouts) >= 3000 AND sum(gs) >= sum(g) / 2
