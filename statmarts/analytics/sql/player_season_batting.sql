SELECT playerid, yearid, count(DISTINCT teamid) AS team_count,
       sum(ab)::BIGINT AS at_bats, sum(h)::BIGINT AS hits, sum(hr)::BIGINT AS home_runs,
       round((sum(h) / nullif(sum(ab), 0))::DECIMAL(38, 12), 3)::DOUBLE AS batting_avg,
       round(((sum(h) + sum(bb))
              / nullif(sum(ab) + sum(bb), 0))::DECIMAL(38, 12), 3)::DOUBLE AS obp,
       round(((sum(h) + sum(h2b) + 2 * sum(h3b) + 3 * sum(hr))
              / nullif(sum(ab), 0))::DECIMAL(38, 12), 3)::DOUBLE AS slg,
       (sum(sum(hr)) OVER (PARTITION BY playerid ORDER BY yearid))::BIGINT AS career_hr
FROM batting
WHERE playerid IS NOT NULL AND yearid IS NOT NULL
GROUP BY playerid, yearid
