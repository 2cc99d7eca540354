SELECT playerid, yearid, teamid, stint, ab / nullif(hr, 0) AS at_bats_per_hr FROM batting
