WITH named AS (
    SELECT franchid, yearid, max(name) AS team_name,
           row_number() OVER (PARTITION BY franchid ORDER BY yearid DESC) AS from_last,
           row_number() OVER (PARTITION BY franchid, max(name) ORDER BY yearid DESC) AS of_name
    FROM teams
    WHERE franchid IS NOT NULL AND yearid IS NOT NULL AND name IS NOT NULL
    GROUP BY franchid, yearid
)
SELECT franchid, team_name, min(yearid) AS first_year, max(yearid) AS last_year,
       count(*) AS seasons, min(from_last) = 1 AS is_current
FROM named
GROUP BY franchid, team_name, from_last - of_name
