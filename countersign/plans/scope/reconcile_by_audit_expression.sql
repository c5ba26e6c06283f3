WITH counted AS (
    SELECT task_name, table_name, is_source, is_live, updated_time
    FROM listed_rows
    WHERE CASE WHEN field = 'updated_at' THEN date_trunc(compared_by, coalesce(updated_time, created_time))
                                              <= date_trunc(compared_by, checkpoint_value) END
)
SELECT task_name, table_name,
       if(source_readable, count(*) FILTER (is_source), NULL) AS source_count,
       if(target_readable, count(*) FILTER (is_live), NULL) AS target_count,
       if(source_readable, count(*) FILTER (is_source AND updated_time IS NULL), NULL) AS gained_rows,
       source_count - target_count AS diff_count,
       if(diff_count = 0, 'PASSED', 'FAILED') AS recon_status
FROM listed LEFT JOIN counted USING (task_name, table_name)
WHERE field = 'updated_at' AND checkpoint_value IS NOT NULL
GROUP BY task_name, table_name, source_readable, target_readable
