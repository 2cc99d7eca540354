SELECT playerid, sum(sign)::BIGINT AS lines_change,
       coalesce(sum(sign * ab), 0)::BIGINT AS ab_change,
       coalesce(sum(sign * h), 0)::BIGINT AS h_change,
       coalesce(sum(sign * hr), 0)::BIGINT AS hr_change
FROM (SELECT playerid, ab, h, hr, 1 AS sign FROM ${merge_batting_corrections}
      UNION ALL
      SELECT playerid, ab, h, hr, -1 FROM batting)
GROUP BY playerid
HAVING [lines_change, ab_change, h_change, hr_change] <> [0, 0, 0, 0]
