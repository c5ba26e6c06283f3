WITH counts AS (
    SELECT task_name, table_name,
           count(*) FILTER (is_source) AS sent, count(*) FILTER (is_live) AS received
    FROM listed_rows
    WHERE audit_column IS NULL OR audit_time BETWEEN TIMESTAMP '2024-02-01' AND TIMESTAMP '2024-03-01'
    GROUP BY ALL
)
SELECT task_name, table_name, TIMESTAMP '2024-02-01' AS checkpoint_value,
       if(source_readable, coalesce(sent, 0), NULL) AS source_count,
       if(target_readable, coalesce(received, 0), NULL) AS target_count,
       source_count - target_count AS diff_count,
       if(diff_count IS NULL, 'ERROR', 'SUCCESS') AS job_status,
       if(diff_count = 0, 'PASSED', 'FAILED') AS recon_status
FROM listed LEFT JOIN counts USING (task_name, table_name)
