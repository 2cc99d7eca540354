SELECT min(yearid) AS first_year,
       max(yearid) AS last_year,
       (SELECT count(*) FROM batting) AS batting_rows,
       (SELECT count(*) FROM pitching) AS pitching_rows
FROM (SELECT yearid FROM batting UNION ALL SELECT yearid FROM pitching)
