WITH paid AS (
    SELECT playerid, yearid, sum(salary) AS pay
    FROM salaries
    WHERE playerid IS NOT NULL AND yearid IS NOT NULL AND salary IS NOT NULL
    GROUP BY ALL
)
SELECT paid.*,
       max(earlier.yearid) AS previous_year,
       arg_max(earlier.pay, earlier.yearid) AS previous_pay,
       paid.pay / nullif(arg_max(earlier.pay, earlier.yearid), 0) AS pay_ratio,
       count(*) FILTER (earlier.pay >= paid.pay) = 0 AS is_career_high
FROM paid
LEFT JOIN paid AS earlier ON earlier.playerid = paid.playerid AND earlier.yearid < paid.yearid
GROUP BY paid.playerid, paid.yearid, paid.pay
