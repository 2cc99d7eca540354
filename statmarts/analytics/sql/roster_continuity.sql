WITH members AS (
    SELECT playerid, teamid, yearid, coalesce(sum(ab), 0) AS ab FROM batting
    WHERE playerid IS NOT NULL AND teamid IS NOT NULL AND yearid IS NOT NULL
    GROUP BY ALL
)
SELECT teamid, yearid, count(*) AS players, count(stayed) AS returning_players,
       sum(if(stayed, ab, 0)) / nullif(sum(ab), 0) AS continuity
FROM members
LEFT JOIN (SELECT playerid, teamid, yearid + 1 AS yearid, true AS stayed FROM members)
USING (playerid, teamid, yearid)
GROUP BY ALL
