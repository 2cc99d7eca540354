SELECT *, inducted_year - last_season AS years_waited
FROM (SELECT playerid, count(DISTINCT yearid) AS ballot_years, min(yearid) AS first_ballot,
             max(votes / ballots) FILTER (ballots > 0) AS best_share,
             min(yearid) FILTER (inducted = 'Y') AS inducted_year
      FROM halloffame
      WHERE category = 'Player' AND playerid IS NOT NULL
      GROUP BY playerid)
LEFT JOIN (SELECT playerid, max(yearid) AS last_season
           FROM (SELECT playerid, yearid FROM batting UNION SELECT playerid, yearid FROM pitching)
           GROUP BY playerid) USING (playerid)
