SELECT CASE grouping(decade, yearid, lgid) WHEN 0 THEN 'league' WHEN 1 THEN 'year'
                                           WHEN 3 THEN 'decade' ELSE 'all' END AS grain,
       decade, yearid, lgid, count(DISTINCT playerid) AS players,
       sum(ab)::BIGINT AS at_bats, sum(h)::BIGINT AS hits, sum(hr)::BIGINT AS home_runs,
       round((sum(h) / nullif(sum(ab), 0))::DECIMAL(38, 12), 3)::DOUBLE AS batting_avg
FROM (SELECT *, floor(yearid / 10)::BIGINT * 10 AS decade FROM batting WHERE yearid IS NOT NULL)
GROUP BY ROLLUP (decade, yearid, lgid)
HAVING count(*) > 0
