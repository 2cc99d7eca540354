SELECT row_number() OVER (ORDER BY salary DESC NULLS LAST, playerid, yearid NULLS FIRST,
                                   teamid NULLS FIRST) AS rank,
       namefirst || ' ' || namelast AS player_name,
       teamid AS team,
       yearid AS year,
       salary,
       round(salary / 1e4) / 100 AS salary_millions
FROM salaries JOIN people USING (playerid)
ORDER BY rank
LIMIT 25
