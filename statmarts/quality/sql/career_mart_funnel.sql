WITH lines AS (
    SELECT 'mart_career_batting' AS table_name, playerid, yearid >= 1950 AS is_modern,
           sum(ab) FILTER (yearid >= 1950) OVER (PARTITION BY playerid) >= 1000 AS qualifies
    FROM batting
    UNION ALL
    SELECT 'mart_career_pitching', playerid, yearid >= 1920,
           sum(ipouts) FILTER (yearid >= 1920) OVER (PARTITION BY playerid) >= 3000
    FROM pitching
)
SELECT table_name,
       CASE WHEN is_modern IS NULL THEN 'no_year'
            WHEN NOT is_modern THEN 'too_early'
            WHEN lines.playerid IS NULL THEN 'no_player'
            WHEN people.playerid IS NULL THEN 'unknown_player'
            WHEN qualifies THEN 'counted'
            ELSE 'short_career' END AS fate,
       count(*) AS source_rows
FROM lines LEFT JOIN people ON lines.playerid = people.playerid
GROUP BY ALL
