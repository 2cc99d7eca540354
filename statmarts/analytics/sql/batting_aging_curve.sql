WITH seasons AS (
    SELECT playerid, yearid, sum(h) / sum(ab) AS hit_rate, sum(hr) / sum(ab) AS hr_rate
    FROM batting
    GROUP BY playerid, yearid
    HAVING sum(ab) >= 100 AND sum(h) IS NOT NULL AND sum(hr) IS NOT NULL
)
SELECT later.yearid - birthyear AS age,
       count(*) AS pairs,
       avg(later.hit_rate - earlier.hit_rate) AS avg_change,
       avg(later.hr_rate - earlier.hr_rate) AS hr_rate_change
FROM seasons AS later JOIN seasons AS earlier USING (playerid) JOIN people USING (playerid)
WHERE later.yearid = earlier.yearid + 1 AND later.yearid - birthyear BETWEEN 18 AND 45
GROUP BY ALL
