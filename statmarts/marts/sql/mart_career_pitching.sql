SELECT playerid, namefirst || ' ' || namelast AS player_name,
       min(yearid) AS debut_year, max(yearid) AS final_year, count(DISTINCT yearid) AS seasons,
       sum(w)::BIGINT AS wins, sum(l)::BIGINT AS losses, sum(g)::BIGINT AS games,
       sum(sv)::BIGINT AS saves, sum(ipouts)::BIGINT AS ip_outs,
       round(sum(ipouts) / 3, 1) AS innings_pitched,
       sum(so)::BIGINT AS strikeouts, sum(bb)::BIGINT AS walks, sum(hr)::BIGINT AS hr_allowed,
       round((27 * sum(er) / nullif(sum(ipouts), 0))::DECIMAL(38, 12), 2)::DOUBLE AS era
FROM pitching JOIN people USING (playerid)
WHERE yearid >= 1920
GROUP BY playerid, namefirst, namelast
HAVING sum(ipouts) >= 3000
