SELECT table_name,
       CASE WHEN table_name LIKE 'mart%' THEN 'mart' ELSE 'staged' END AS layer,
       row_count,
       CASE WHEN table_name LIKE 'mart%' THEN row_count END AS exported_rows
FROM ${table_row_counts}
