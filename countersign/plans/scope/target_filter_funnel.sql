WITH classed AS (
    SELECT task_name, table_name,
           CASE WHEN NOT origin_ok THEN 'other_origin'
                WHEN delete_on AND delete_marker = 'D' THEN 'deleted'
                WHEN delete_on AND delete_marker IS NULL THEN 'null_marker'
                WHEN NOT in_scope THEN 'out_of_scope'
                ELSE 'counted' END AS class
    FROM listed_rows
    WHERE NOT is_source
)
SELECT task_name, table_name, count(class) AS all_rows,
       count(*) FILTER (class = 'other_origin') AS other_origin_rows,
       count(*) FILTER (class = 'deleted') AS deleted_rows,
       count(*) FILTER (class = 'null_marker') AS null_marker_rows,
       count(*) FILTER (class = 'out_of_scope') AS out_of_scope_rows,
       count(*) FILTER (class = 'counted') AS counted_rows
FROM listed LEFT JOIN classed USING (task_name, table_name)
WHERE route <> 'HIVE' AND checkpoint_value IS NOT NULL
GROUP BY ALL
