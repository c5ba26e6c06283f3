-- Compares the sorted rows themselves instead of their hashes.
WITH counted AS (
    SELECT task_name, table_name, is_source, is_live, row_id, content
    FROM content_rows
    WHERE in_scope
)
SELECT task_name, table_name,
       count(*) FILTER (is_source) AS source_count, count(*) FILTER (is_live) AS target_count,
       CASE WHEN source_count <> target_count THEN 'COUNT_DIFFERS'
            WHEN list_sort(list(row_id) FILTER (is_source))
                 IS DISTINCT FROM list_sort(list(row_id) FILTER (is_live)) THEN 'KEYS_DIFFER'
            WHEN list_sort(list(content) FILTER (is_source))
                 IS DISTINCT FROM list_sort(list(content) FILTER (is_live)) THEN 'CONTENT_DIFFERS'
            ELSE 'SAME' END AS finding
FROM listed LEFT JOIN counted USING (task_name, table_name)
WHERE checkpoint_value IS NOT NULL
GROUP BY task_name, table_name
