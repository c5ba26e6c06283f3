WITH row_keys AS (
    SELECT task_name, table_name, row_id,
           count(*) FILTER (is_source AND in_scope) - count(*) FILTER (is_live AND in_scope) AS diff,
           CASE WHEN diff > 0 AND bool_or(is_live AND NOT in_scope) THEN 'out_of_scope'
                WHEN diff > 0 AND bool_or(origin_ok AND NOT marker_ok) THEN 'marked'
                WHEN diff > 0 THEN 'lost'
                WHEN diff < 0 AND bool_or(is_source AND in_scope) THEN 'duplicated'
                WHEN diff < 0 AND bool_or(is_source) THEN 'stale'
                WHEN diff < 0 THEN 'orphan' END AS cause
    FROM listed_rows
    GROUP BY task_name, table_name, row_id
)
SELECT task_name, table_name, coalesce(sum(diff), 0)::BIGINT AS diff_count,
       sum(if(cause = 'out_of_scope', diff, 0))::BIGINT AS out_of_scope_rows,
       sum(if(cause = 'marked', diff, 0))::BIGINT AS marked_rows,
       sum(if(cause = 'lost', diff, 0))::BIGINT AS lost_rows,
       sum(if(cause = 'duplicated', -diff, 0))::BIGINT AS duplicated_rows,
       sum(if(cause = 'stale', -diff, 0))::BIGINT AS stale_rows,
       sum(if(cause = 'orphan', -diff, 0))::BIGINT AS orphan_rows,
       diff_count = 0 AND count(cause) > 0 AS masked
FROM listed LEFT JOIN row_keys USING (task_name, table_name)
WHERE checkpoint_value IS NOT NULL
GROUP BY task_name, table_name
