WITH lines AS (
    SELECT playerid, yearid, 'hits' AS stat, h AS amount, [1000, 2000, 3000] AS marks FROM batting
    UNION ALL SELECT playerid, yearid, 'home_runs', hr, [100, 300, 500, 700] FROM batting
    UNION ALL SELECT playerid, yearid, 'wins', w, [100, 200, 300] FROM pitching
    UNION ALL SELECT playerid, yearid, 'strikeouts', so, [1000, 2000, 3000] FROM pitching
),
running AS (
    SELECT *, sum(amount) OVER (PARTITION BY playerid, stat ORDER BY yearid) AS total
    FROM lines WHERE yearid IS NOT NULL
)
SELECT playerid, namefirst || ' ' || namelast AS player_name, stat, mark::BIGINT AS milestone,
       min(yearid) AS yearid
FROM (SELECT *, unnest(marks) AS mark FROM running) JOIN people USING (playerid)
WHERE total >= mark
GROUP BY ALL
