WITH members AS (SELECT DISTINCT playerid, teamid, yearid FROM batting)
SELECT a.playerid AS playerid_a, b.playerid AS playerid_b, count(*) AS shared_seasons,
       count(DISTINCT teamid) AS shared_teams, min(yearid) AS first_year, max(yearid) AS last_year
FROM members AS a JOIN members AS b USING (teamid, yearid)
WHERE a.playerid < b.playerid
GROUP BY a.playerid, b.playerid
HAVING count(*) >= 5
