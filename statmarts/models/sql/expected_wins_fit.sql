SELECT teamid, yearid, decade, w, l, exponent,
       (w + l) / (1 + pow(ra / r, exponent)) AS expected_wins
FROM (SELECT *, floor(yearid / 10)::BIGINT * 10 AS decade,
             sum(ln(r / ra) * ln(w / l)) OVER era
                 / nullif(sum(ln(r / ra) ^ 2) OVER era, 0) AS exponent
      FROM teams
      WHERE yearid IS NOT NULL AND w > 0 AND l > 0 AND r > 0 AND ra > 0
      WINDOW era AS (PARTITION BY floor(yearid / 10)))
