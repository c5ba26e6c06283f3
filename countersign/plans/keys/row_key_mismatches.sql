SELECT task_name, table_name, row_id,
       count(*) FILTER (is_source) AS source_count, count(*) FILTER (is_live) AS target_count,
       CASE WHEN target_count = 0 THEN 'MISSING'
            WHEN source_count = 0 THEN 'ORPHAN'
            WHEN target_count > source_count THEN 'DUPLICATED'
            ELSE 'SHORT' END AS kind
FROM listed_rows
WHERE in_scope AND checkpoint_value IS NOT NULL
GROUP BY task_name, table_name, row_id
HAVING source_count <> target_count
