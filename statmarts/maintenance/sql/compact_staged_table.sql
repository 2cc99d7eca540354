-- A year of more than a million rows may have more files than this, but fewer than twice as many.
SELECT yearid, count(*) AS row_count, sum(ab)::BIGINT AS at_bats, sum(hr)::BIGINT AS home_runs,
       ceil(count(*) / 1e6)::BIGINT AS data_files
FROM batting
GROUP BY yearid
