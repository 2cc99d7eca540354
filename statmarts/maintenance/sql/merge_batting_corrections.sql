WITH winners AS ${stream_batting_corrections}
SELECT playerid, yearid, teamid, stint, ab, h, hr, 'kept' AS origin
FROM batting ANTI JOIN winners USING (playerid, yearid, teamid, stint)
UNION ALL
SELECT playerid, yearid, teamid, stint, ab, h, hr, 'updated'
FROM winners SEMI JOIN batting USING (playerid, yearid, teamid, stint)
WHERE NOT is_deleted
UNION ALL
SELECT playerid, yearid, teamid, stint, ab, h, hr, 'inserted'
FROM winners ANTI JOIN batting USING (playerid, yearid, teamid, stint)
WHERE NOT is_deleted
