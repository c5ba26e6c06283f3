WITH loads AS (
    SELECT task_name, table_name, max(loaded_at) AS last_loaded_at
    FROM listed_rows
    WHERE is_live AND in_scope
    GROUP BY ALL
)
SELECT task_name, table_name, source_count, target_count, diff_count, last_loaded_at, recon_status
FROM checkpoint_verdicts LEFT JOIN loads USING (task_name, table_name)
