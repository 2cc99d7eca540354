WITH clubs AS (
    SELECT teamid, yearid, sum(w)::BIGINT AS team_wins, sum(l)::BIGINT AS team_losses
    FROM teams GROUP BY ALL
), staffs AS (
    SELECT teamid, yearid, sum(w)::BIGINT AS pitcher_wins, sum(l)::BIGINT AS pitcher_losses
    FROM pitching GROUP BY ALL
)
SELECT teamid, yearid, team_wins, team_losses, pitcher_wins, pitcher_losses,
       CASE WHEN clubs.teamid IS NULL THEN 'no_team'
            WHEN staffs.teamid IS NULL THEN 'no_pitching'
            WHEN team_wins = pitcher_wins AND team_losses = pitcher_losses THEN 'match'
            ELSE 'mismatch' END AS status
FROM clubs FULL JOIN staffs USING (teamid, yearid)
WHERE teamid IS NOT NULL AND yearid IS NOT NULL
