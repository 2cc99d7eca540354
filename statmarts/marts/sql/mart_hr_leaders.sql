SELECT row_number() OVER (ORDER BY sum(hr) DESC NULLS LAST, playerid) AS rank,
       namefirst || ' ' || namelast AS player_name,
       sum(hr)::BIGINT AS career_hr,
       round((sum(h) / nullif(sum(ab), 0))::DECIMAL(38, 12), 3)::DOUBLE AS batting_avg,
       count(DISTINCT yearid) AS seasons
FROM batting JOIN people USING (playerid)
GROUP BY playerid, namefirst, namelast
HAVING sum(ab) >= 500
ORDER BY rank
LIMIT 50
