SELECT playerid,
       namefirst || ' ' || namelast AS player_name,
       (SELECT sum(ab) FROM batting WHERE playerid = p.playerid)::BIGINT AS at_bats,
       (SELECT sum(hr) FROM batting WHERE playerid = p.playerid)::BIGINT AS home_runs,
       (SELECT sum(ipouts) FROM pitching WHERE playerid = p.playerid)::BIGINT AS ip_outs,
       (SELECT sum(w) FROM pitching WHERE playerid = p.playerid)::BIGINT AS pitching_wins,
       (SELECT sum(salary) FROM salaries WHERE playerid = p.playerid) AS earnings,
       (SELECT count(*) FROM awardsplayers WHERE playerid = p.playerid) AS awards,
       (SELECT min(yearid) FROM halloffame
        WHERE playerid = p.playerid AND inducted = 'Y') AS inducted_year
FROM people AS p
