WITH played AS (
    SELECT franchid, yearid, count(*) FILTER (wswin = 'Y') > 0 AS title,
           row_number() OVER (PARTITION BY franchid ORDER BY yearid DESC) AS from_last
    FROM teams
    WHERE franchid IS NOT NULL AND yearid IS NOT NULL
    GROUP BY franchid, yearid
), longest AS (
    SELECT franchid, count(*) AS length, min(yearid) AS drought_start, max(yearid) AS drought_end
    FROM (SELECT *, row_number() OVER (PARTITION BY franchid ORDER BY yearid DESC) AS dry
          FROM played WHERE NOT title)
    GROUP BY franchid, from_last - dry
    QUALIFY row_number() OVER (PARTITION BY franchid ORDER BY length DESC, drought_start) = 1
)
SELECT franchid, count(*) AS seasons, count(*) FILTER (title) AS titles,
       coalesce(length, 0) AS longest_drought, drought_start, drought_end,
       coalesce(min(from_last) FILTER (title) - 1, count(*)) AS current_drought
FROM played LEFT JOIN longest USING (franchid)
GROUP BY franchid, length, drought_start, drought_end
