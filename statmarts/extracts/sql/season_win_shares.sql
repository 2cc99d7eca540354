SELECT teamid, yearid, round((w / nullif(w + l, 0))::DECIMAL(38, 12), 3)::DOUBLE AS win_pct
FROM teams
