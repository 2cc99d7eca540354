SELECT playerid, yearid, teamid, stint, h2b AS doubles, h3b AS triples, hr AS home_runs,
       h2b + h3b + hr AS extra_base_hits
FROM batting
