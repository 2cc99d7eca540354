SELECT *,
       round((hits / nullif(at_bats, 0))::DECIMAL(38, 12), 3)::DOUBLE AS batting_avg,
       round(((hits + walks) / nullif(at_bats + walks, 0))::DECIMAL(38, 12), 3)::DOUBLE AS obp,
       round(((hits + doubles + 2 * triples + 3 * home_runs)
              / nullif(at_bats, 0))::DECIMAL(38, 12), 3)::DOUBLE AS slg
FROM (SELECT playerid, namefirst || ' ' || namelast AS player_name,
             min(yearid) AS debut_year, max(yearid) AS final_year,
             count(DISTINCT yearid) AS seasons,
             sum(g)::BIGINT AS games, sum(ab)::BIGINT AS at_bats, sum(h)::BIGINT AS hits,
             sum(hr)::BIGINT AS home_runs, sum(rbi)::BIGINT AS rbi, sum(bb)::BIGINT AS walks,
             sum(so)::BIGINT AS strikeouts, sum(h2b)::BIGINT AS doubles,
             sum(h3b)::BIGINT AS triples, sum(sb)::BIGINT AS stolen_bases
      FROM batting JOIN people USING (playerid)
      WHERE yearid >= 1950
      GROUP BY ALL)
WHERE at_bats >= 1000
