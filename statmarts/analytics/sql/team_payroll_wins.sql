SELECT teamid, yearid, lgid, payroll, wins,
       payroll / nullif(wins, 0) AS cost_per_win,
       CASE WHEN lgid IS NOT NULL
            THEN payroll / nullif(avg(payroll) OVER (PARTITION BY lgid, yearid), 0)
       END AS payroll_index
FROM (SELECT teamid, yearid, sum(salary) AS payroll FROM salaries GROUP BY ALL)
JOIN (SELECT teamid, yearid, max(w) AS wins, max(lgid) AS lgid FROM teams GROUP BY ALL)
     USING (teamid, yearid)
WHERE payroll IS NOT NULL
