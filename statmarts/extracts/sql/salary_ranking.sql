SELECT row_number() OVER (ORDER BY salary DESC NULLS LAST, playerid NULLS FIRST, yearid NULLS FIRST,
                                   teamid NULLS FIRST) AS rank,
       playerid, yearid, teamid, salary
FROM salaries
