SELECT yearid, count(*) AS row_count, count(*) FILTER (edition > yearid) AS late_rows,
       sum(ab)::BIGINT AS at_bats, sum(hr)::BIGINT AS home_runs
FROM (SELECT DISTINCT * FROM batting)
GROUP BY yearid
