WITH seasons AS (
    SELECT playerid, yearid, sum(coalesce(hr, 0)) AS hr, sum(coalesce(ab, 0)) AS ab
    FROM batting JOIN people USING (playerid)
    WHERE yearid IS NOT NULL
    GROUP BY ALL
), established AS (
    SELECT playerid, sum(hr) AS career_hr FROM seasons GROUP BY playerid HAVING sum(ab) >= 1000
)
SELECT playerid, opening.yearid AS start_year, count(*) AS peak_seasons,
       sum(covered.hr)::BIGINT AS peak_hr, sum(covered.ab)::BIGINT AS peak_at_bats,
       sum(covered.hr) / nullif(career_hr, 0) AS career_share
FROM established JOIN seasons AS opening USING (playerid) JOIN seasons AS covered USING (playerid)
WHERE covered.yearid BETWEEN opening.yearid AND opening.yearid + 4
GROUP BY playerid, opening.yearid, career_hr
QUALIFY row_number() OVER (PARTITION BY playerid ORDER BY peak_hr DESC, start_year) = 1
