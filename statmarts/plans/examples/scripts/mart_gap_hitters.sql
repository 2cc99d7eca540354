-- Hitters who live on doubles and triples, with their honours.
DROP TABLE IF EXISTS honours;
CREATE TEMP TABLE honours AS
SELECT playerID, SUM(kind = 'award') AS awards, SUM(kind = 'induction') > 0 AS inducted
FROM (SELECT playerID, 'award' AS kind FROM AwardsPlayers
      UNION ALL
      SELECT playerID, 'induction' FROM HallOfFame WHERE inducted LIKE 'y%')
GROUP BY playerID;

DROP TABLE IF EXISTS mart_gap_hitters;
CREATE TABLE mart_gap_hitters AS
WITH careers AS (
    SELECT playerID, SUM("2B") + SUM("3B") AS gap_hits, SUM(AB) AS at_bats
    FROM Batting
    GROUP BY playerID
    HAVING SUM("2B") >= 100
)
SELECT c.playerID,
       p.nameLast || ', ' || p.nameFirst AS listed_as,
       c.gap_hits,
       c.at_bats / c.gap_hits AS at_bats_between,
       CAST(c.gap_hits AS REAL) / c.at_bats AS gap_rate,
       IFNULL(h.awards, 0) AS awards,
       IFNULL(h.inducted, 0) AS inducted
FROM careers c
JOIN People p USING (playerID)
LEFT JOIN honours h USING (playerID)
ORDER BY c.gap_hits DESC, c.playerID;
