WITH seasons AS (
    SELECT playerid, yearid, sum(hr) AS hr FROM batting JOIN people USING (playerid) GROUP BY ALL
)
SELECT years.yearid,
       row_number() OVER (PARTITION BY years.yearid ORDER BY sum(hr) DESC, playerid) AS rank,
       playerid,
       sum(hr)::BIGINT AS career_hr
FROM (SELECT DISTINCT yearid FROM seasons) AS years JOIN seasons ON seasons.yearid <= years.yearid
GROUP BY years.yearid, playerid
HAVING sum(hr) > 0
QUALIFY rank <= 10
