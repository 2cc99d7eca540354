-- The outer joins give an empty table one row of nulls, so that its columns are listed too.
WITH records AS (
    SELECT 'people' AS table_name, [COLUMNS(t.*)::VARCHAR, typeof(COLUMNS(t.*))]
    FROM (SELECT 1) LEFT JOIN people AS t ON true
    UNION ALL BY NAME
    SELECT 'batting' AS table_name, [COLUMNS(t.*)::VARCHAR, typeof(COLUMNS(t.*))]
    FROM (SELECT 1) LEFT JOIN batting AS t ON true
    UNION ALL BY NAME
    SELECT 'pitching' AS table_name, [COLUMNS(t.*)::VARCHAR, typeof(COLUMNS(t.*))]
    FROM (SELECT 1) LEFT JOIN pitching AS t ON true
    UNION ALL BY NAME
    SELECT 'teams' AS table_name, [COLUMNS(t.*)::VARCHAR, typeof(COLUMNS(t.*))]
    FROM (SELECT 1) LEFT JOIN teams AS t ON true
    UNION ALL BY NAME
    SELECT 'salaries' AS table_name, [COLUMNS(t.*)::VARCHAR, typeof(COLUMNS(t.*))]
    FROM (SELECT 1) LEFT JOIN salaries AS t ON true
    UNION ALL BY NAME
    SELECT 'halloffame' AS table_name, [COLUMNS(t.*)::VARCHAR, typeof(COLUMNS(t.*))]
    FROM (SELECT 1) LEFT JOIN halloffame AS t ON true
    UNION ALL BY NAME
    SELECT 'awardsplayers' AS table_name, [COLUMNS(t.*)::VARCHAR, typeof(COLUMNS(t.*))]
    FROM (SELECT 1) LEFT JOIN awardsplayers AS t ON true),
counts AS (
    SELECT table_name, column_name, count(cell[1]) AS n,
           if(cell[2] = 'VARCHAR', cell[1], NULL) AS text,
           if(cell[2] = 'VARCHAR', NULL, cell[1])::DOUBLE AS number
    FROM (UNPIVOT records ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE cell)
    GROUP BY ALL)
SELECT table_name, column_name, sum(n)::BIGINT AS value_count,
       count(*) FILTER (n > 0) AS distinct_count, max(n) AS top_count,
       first(text ORDER BY n DESC, text) AS top_text,
       first(number ORDER BY n DESC, number) AS top_number,
       min(coalesce(number, length(text))) AS min_value,
       max(coalesce(number, length(text))) AS max_value
FROM counts
GROUP BY ALL
