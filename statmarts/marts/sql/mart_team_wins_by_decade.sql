SELECT yearid // 10 * 10 AS decade,
       first(name ORDER BY yearid DESC, name DESC NULLS LAST) AS team_name,
       franchid,
       sum(w)::BIGINT AS total_wins,
       sum(l)::BIGINT AS total_losses,
       count(*) AS seasons_played,
       round((sum(w) / nullif(sum(w) + sum(l), 0))::DECIMAL(38, 12), 3)::DOUBLE AS win_pct,
       count(*) FILTER (wswin = 'Y') AS world_series_wins
FROM teams
WHERE yearid >= 1900
GROUP BY ALL
