WITH active AS (
    SELECT playerid, yearid, min(yearid) OVER (PARTITION BY playerid) AS debut_year
    FROM (SELECT playerid, yearid FROM batting UNION SELECT playerid, yearid FROM pitching)
    WHERE playerid IS NOT NULL AND yearid IS NOT NULL
)
SELECT debut_year, yearid - debut_year AS years_since, count(*) AS active_players, cohort_size,
       count(*) / cohort_size AS retention
FROM active
JOIN (SELECT debut_year, count(DISTINCT playerid) AS cohort_size FROM active GROUP BY ALL)
     USING (debut_year)
GROUP BY debut_year, yearid, cohort_size
