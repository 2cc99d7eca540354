WITH hitters AS (
    SELECT playerid, namefirst || ' ' || namelast AS player_name,
           floor(max(yearid) / 10)::BIGINT * 10 AS final_decade,
           sum(coalesce(h, 0))::BIGINT AS career_hits, sum(coalesce(hr, 0))::BIGINT AS career_hr,
           coalesce(playerid IN (SELECT playerid FROM ${player_inductions}), false) AS inducted
    FROM batting JOIN people USING (playerid)
    GROUP BY playerid, namefirst, namelast
    HAVING sum(ab) >= 500 AND max(yearid) IS NOT NULL
)
SELECT * EXCLUDE (inducted),
       avg(career_hits) FILTER (inducted) OVER (PARTITION BY final_decade) AS hof_mean_hits,
       avg(career_hr) FILTER (inducted) OVER (PARTITION BY final_decade) AS hof_mean_hr
FROM hitters
QUALIFY NOT inducted AND career_hits > hof_mean_hits AND career_hr > hof_mean_hr
