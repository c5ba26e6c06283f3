WITH windows AS (
    SELECT task_name, table_name,
           unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY)) AS opens
    FROM listed
    WHERE timed
)
SELECT w.task_name, w.table_name, opens::DATE AS window_date,
       count(*) FILTER (is_source) AS source_count, count(*) FILTER (is_live) AS target_count,
       source_count - target_count AS diff_count,
       if(diff_count = 0, 'PASSED', 'FAILED') AS recon_status
FROM windows w
LEFT JOIN timed_rows r ON r.task_name = w.task_name AND r.table_name = w.table_name
    AND audit_time BETWEEN opens AND opens + INTERVAL 1 DAY
GROUP BY w.task_name, w.table_name, opens
