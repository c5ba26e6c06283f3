SELECT side, schema_name, table_name, count(*) AS delivered_rows,
       count(DISTINCT (row_id, created_at, updated_at, changed_ymd, dsn, delete_marker))
           AS distinct_changes,
       delivered_rows - distinct_changes AS redelivered_rows
FROM stored_rows
WHERE side <> 'SOURCE'
GROUP BY side, schema_name, table_name
