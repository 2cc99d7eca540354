WITH earlier AS (
    SELECT playerid, sum(ipouts)::BIGINT AS old_outs, sum(w)::BIGINT AS old_wins,
           round((27 * sum(er) / nullif(sum(ipouts), 0))::DECIMAL(38, 12), 2)::DOUBLE AS old_era
    FROM pitching JOIN people USING (playerid)
    WHERE yearid >= 1920 AND coalesce(edition, 0) <= 2016
    GROUP BY playerid
    HAVING sum(ipouts) >= 3000
), later AS (
    SELECT playerid, ip_outs AS new_outs, wins AS new_wins, era AS new_era
    FROM ${mart_career_pitching}
)
SELECT playerid,
       CASE WHEN old_outs IS NULL THEN 'added' WHEN new_outs IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       old_outs, new_outs, old_wins, new_wins, old_era, new_era
FROM earlier FULL JOIN later USING (playerid)
WHERE old_outs IS DISTINCT FROM new_outs OR old_wins IS DISTINCT FROM new_wins
   OR old_era IS DISTINCT FROM new_era
