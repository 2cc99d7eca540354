SELECT teamid, yearid, floor(yearid / 10)::BIGINT * 10 AS decade FROM teams
