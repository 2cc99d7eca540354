SELECT row_number() OVER (ORDER BY sum(salary) DESC NULLS LAST, playerid NULLS FIRST) AS rank,
       playerid, sum(salary) AS earnings
FROM salaries
GROUP BY playerid
QUALIFY rank <= 25
