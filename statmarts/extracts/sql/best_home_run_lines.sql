SELECT row_number() OVER (ORDER BY hr DESC NULLS LAST, playerid NULLS FIRST, yearid NULLS FIRST,
                                   teamid NULLS FIRST, stint NULLS FIRST) AS rank,
       playerid, yearid, teamid, stint, hr
FROM batting
QUALIFY rank <= 25
