SELECT franchid, floor(yearid / 10)::BIGINT * 10 AS decade,
       first(name ORDER BY yearid DESC, name DESC NULLS LAST) AS team_name
FROM teams
GROUP BY ALL
