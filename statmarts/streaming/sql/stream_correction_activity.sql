SELECT make_timestamp(epoch_us(issued_at))::DATE AS issue_day,
       count(*) AS corrections,
       count(*) FILTER (op = 'upsert') AS upserts,
       count(*) FILTER (op = 'delete') AS deletes,
       count(*) FILTER (epoch_us(received_at) - epoch_us(issued_at) > 86400e6) AS late_corrections
FROM (SELECT DISTINCT * FROM batting_corrections WHERE issued_at IS NOT NULL)
GROUP BY ALL
