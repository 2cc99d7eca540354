-- DuckDB's levenshtein counts bytes, so one edit is spelled out over code points.
WITH persons AS (
    SELECT playerid, birthyear, birthmonth, birthday,
           nullif(lower(trim(namefirst, ' ')), '') AS given,
           nullif(lower(trim(namelast, ' ')), '') AS surname
    FROM people
), namesakes AS (
    SELECT a.playerid AS playerid_a, b.playerid AS playerid_b, a.surname AS x, b.surname AS y
    FROM persons a JOIN persons b USING (birthyear, birthmonth, birthday, given)
    WHERE a.playerid < b.playerid
)
SELECT DISTINCT playerid_a, playerid_b, (x <> y)::BIGINT AS name_distance
FROM (SELECT *, unnest(range(length(x) + 1)) AS same FROM namesakes)
WHERE left(x, same) = left(y, same)
  AND (substr(x, same + 2) = substr(y, same + 2)
       OR substr(x, same + 2) = substr(y, same + 1)
       OR substr(x, same + 1) = substr(y, same + 2))
