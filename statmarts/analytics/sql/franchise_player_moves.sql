WITH homes AS (
    SELECT playerid, yearid, franchid
    FROM batting
    JOIN (SELECT teamid, yearid, min(franchid) AS franchid FROM teams GROUP BY ALL)
         USING (teamid, yearid)
    WHERE playerid IS NOT NULL AND franchid IS NOT NULL
    GROUP BY playerid, yearid, franchid
    QUALIFY row_number() OVER (PARTITION BY playerid, yearid
                               ORDER BY sum(coalesce(g, 0)) DESC, franchid) = 1
)
SELECT from_franchid, franchid AS to_franchid, count(*) AS moves,
       count(DISTINCT playerid) AS players, min(yearid) AS first_year, max(yearid) AS last_year
FROM (SELECT *, lag(franchid) OVER (PARTITION BY playerid ORDER BY yearid) AS from_franchid
      FROM homes)
WHERE from_franchid <> franchid
GROUP BY from_franchid, franchid
