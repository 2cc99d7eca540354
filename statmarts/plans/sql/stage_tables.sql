WITH profile AS (
    SELECT 'people' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM people
    UNION ALL BY NAME
    SELECT 'batting' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM batting
    UNION ALL BY NAME
    SELECT 'pitching' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM pitching
    UNION ALL BY NAME
    SELECT 'teams' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM teams
    UNION ALL BY NAME
    SELECT 'salaries' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM salaries
    UNION ALL BY NAME
    SELECT 'halloffame' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM halloffame
    UNION ALL BY NAME
    SELECT 'awardsplayers' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM awardsplayers
    UNION ALL BY NAME
    SELECT 'batting_corrections' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM batting_corrections
    UNION ALL BY NAME
    SELECT 'batting_files' AS table_name, count(*) AS row_count, count(COLUMNS(*))
    FROM batting_files
)
SELECT table_name, column_name, row_count, row_count - filled AS null_count
FROM (UNPIVOT profile ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME column_name VALUE filled)
