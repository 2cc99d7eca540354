SELECT namefirst || ' ' || namelast AS player_name,
       min(halloffame.yearid) AS inducted_year,
       category,
       sum(hr)::BIGINT AS career_hr,
       sum(h)::BIGINT AS career_hits,
       sum(rbi)::BIGINT AS career_rbi,
       round((sum(h) / nullif(sum(ab), 0))::DECIMAL(38, 12), 3)::DOUBLE AS batting_avg,
       count(DISTINCT batting.yearid) AS seasons
FROM batting JOIN halloffame USING (playerid) JOIN people USING (playerid)
WHERE inducted = 'Y' AND category = 'Player'
GROUP BY playerid, namefirst, namelast, category
HAVING sum(ab) >= 500
