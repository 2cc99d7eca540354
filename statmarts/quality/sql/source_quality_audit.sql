WITH checked AS (
    SELECT 'batting' AS table_name, playerid,
           [playerid, yearid::TEXT, teamid, stint::TEXT] AS parts,
           ab < 0 OR h < 0 OR hr < 0 OR so < 0 AS negative, h > ab AS too_many_hits
    FROM batting
    UNION ALL
    SELECT 'pitching', playerid, [playerid, yearid::TEXT, teamid, stint::TEXT],
           ipouts < 0 OR er < 0 OR so < 0, NULL
    FROM pitching
    UNION ALL
    SELECT 'salaries', playerid, [playerid, yearid::TEXT, teamid], NULL, NULL FROM salaries
    UNION ALL
    SELECT 'teams', NULL, [teamid, yearid::TEXT], NULL, NULL FROM teams
    UNION ALL
    SELECT 'halloffame', playerid, [playerid, yearid::TEXT, votedby], NULL, NULL FROM halloffame
    UNION ALL
    SELECT 'awardsplayers', playerid, [playerid, yearid::TEXT, awardid, lgid], NULL, NULL
    FROM awardsplayers
), counted AS (
    SELECT table_name,
           count(parts) AS row_count,
           count(*) FILTER (list_count(parts) < len(parts)) AS null_key,
           count(*) FILTER (list_count(parts) = len(parts))
               - count(DISTINCT parts) FILTER (list_count(parts) = len(parts)) AS repeated_key,
           count(playerid) FILTER (playerid NOT IN (SELECT playerid FROM people)) AS unknown_player,
           count(*) FILTER (negative) AS negative_value,
           count(*) FILTER (too_many_hits) AS hits_over_at_bats
    FROM (VALUES ('batting'), ('pitching'), ('salaries'), ('teams'), ('halloffame'),
                 ('awardsplayers')) AS audited(table_name)
    LEFT JOIN checked USING (table_name)
    GROUP BY table_name
)
SELECT table_name, rule, violations, row_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME rule VALUE violations)
WHERE CASE rule WHEN 'unknown_player' THEN table_name <> 'teams'
                WHEN 'negative_value' THEN table_name IN ('batting', 'pitching')
                WHEN 'hits_over_at_bats' THEN table_name = 'batting'
                ELSE true END
