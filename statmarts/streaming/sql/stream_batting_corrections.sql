SELECT playerid, yearid, teamid, stint, change_id,
       op = 'delete' AS is_deleted,
       CASE WHEN op = 'upsert' THEN ab END AS ab,
       CASE WHEN op = 'upsert' THEN h END AS h,
       CASE WHEN op = 'upsert' THEN hr END AS hr,
       count(DISTINCT change_id) OVER line AS corrections
FROM batting_corrections
WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL AND stint IS NOT NULL
  AND issued_at IS NOT NULL AND op IN ('upsert', 'delete')
WINDOW line AS (PARTITION BY playerid, yearid, teamid, stint)
QUALIFY row_number() OVER (line ORDER BY issued_at DESC, change_id DESC) = 1
