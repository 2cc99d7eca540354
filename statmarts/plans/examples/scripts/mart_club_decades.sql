-- What each club paid, won and conceded in each decade.
DROP TABLE IF EXISTS mart_club_decades;
CREATE TABLE mart_club_decades AS
SELECT teamID,
       yearID / 10 * 10 AS decade,
       TOTAL(salary) / 1000000.0 AS payroll_millions,
       SUM(wins) AS wins,
       SUM(earned_runs) * 27.0 / SUM(outs) AS staff_era
FROM (SELECT teamID, yearID, salary, NULL AS wins, NULL AS earned_runs, NULL AS outs FROM Salaries
      UNION ALL
      SELECT teamID, yearID, NULL, W, NULL, NULL FROM Teams
      UNION ALL
      SELECT teamID, yearID, NULL, NULL, ER, IPouts FROM Pitching)
WHERE teamID IS NOT NULL AND yearID IS NOT NULL
GROUP BY teamID, yearID / 10
ORDER BY decade, teamID;

CREATE INDEX club_decades_by_team ON mart_club_decades (teamID);
