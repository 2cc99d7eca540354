SELECT hr // 25 * 25 AS hr_from,
       floor(100 * h / ab)::BIGINT * 10 AS avg_from,
       count(*) AS players,
       count(*) FILTER (playerid IN (SELECT playerid FROM ${player_inductions})) AS inductees,
       avg(h) AS mean_hits
FROM (SELECT playerid, sum(ab) AS ab, sum(h) AS h, sum(hr)::BIGINT AS hr
      FROM batting JOIN people USING (playerid) GROUP BY playerid)
WHERE ab >= 500 AND hr > 0 AND h IS NOT NULL
GROUP BY hr_from, avg_from
