WITH awards AS (
    SELECT playerid, awardid, yearid,
           row_number() OVER (PARTITION BY playerid, awardid ORDER BY yearid) AS times_won
    FROM awardsplayers
    WHERE playerid IS NOT NULL AND awardid IS NOT NULL AND yearid IS NOT NULL
    GROUP BY playerid, awardid, yearid
), seasons AS (
    SELECT playerid, yearid AS season, sum(ab)::BIGINT AS at_bats, sum(h)::BIGINT AS hits,
           sum(hr)::BIGINT AS home_runs
    FROM batting GROUP BY playerid, yearid
)
SELECT awards.*, season, at_bats, hits, home_runs
FROM awards LEFT JOIN seasons ON seasons.playerid = awards.playerid AND season <= yearid
QUALIFY row_number() OVER (PARTITION BY awards.playerid, awardid, yearid ORDER BY season DESC) = 1
