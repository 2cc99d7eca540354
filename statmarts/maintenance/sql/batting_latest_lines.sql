SELECT playerid, yearid, teamid, stint, edition, ab, h, hr, count(*) OVER line AS versions
FROM batting
WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND teamid IS NOT NULL AND stint IS NOT NULL
WINDOW line AS (PARTITION BY playerid, yearid, teamid, stint)
QUALIFY row_number() OVER (line ORDER BY edition DESC NULLS LAST, ab DESC NULLS LAST,
                                         h DESC NULLS LAST, hr DESC NULLS LAST) = 1
