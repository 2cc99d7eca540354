SELECT row_number() OVER (ORDER BY era DESC NULLS LAST, playerid) AS row_no,
       playerid, player_name, era,
       CASE WHEN era < 2.5 THEN '< 2.50' WHEN era < 3 THEN '2.50 – 3.00' ELSE '> 3.00' END AS band
FROM (SELECT * FROM ${mart_career_pitching} ORDER BY era NULLS FIRST, playerid LIMIT 20)
