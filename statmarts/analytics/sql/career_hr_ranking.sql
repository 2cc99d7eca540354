SELECT playerid,
       sum(hr)::BIGINT AS career_hr,
       row_number() OVER (ORDER BY sum(hr) DESC NULLS LAST, playerid) AS rank,
       rank() OVER (ORDER BY sum(hr) DESC NULLS LAST) AS shared_rank,
       (rank() OVER (ORDER BY sum(hr) NULLS FIRST) - 1) / count(*) OVER () AS share_below
FROM batting JOIN people USING (playerid)
GROUP BY playerid
HAVING sum(ab) >= 500
