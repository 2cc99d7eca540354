WITH marts AS (
    SELECT 'mart_gap_hitters' AS table_name, count(*) AS row_count
    FROM (SELECT 1 FROM batting JOIN people USING (playerid)
          GROUP BY playerid HAVING sum(h2b) >= 100)
    UNION ALL
    SELECT 'mart_club_decades', count(DISTINCT (teamid, yearid // 10))
    FROM (SELECT teamid, yearid FROM salaries
          UNION SELECT teamid, yearid FROM teams
          UNION SELECT teamid, yearid FROM pitching)
    WHERE teamid IS NOT NULL AND yearid IS NOT NULL
)
SELECT * FROM ${warehouse_full_refresh} WHERE layer = 'staged'
UNION ALL
SELECT table_name, 'mart', row_count, row_count FROM marts
