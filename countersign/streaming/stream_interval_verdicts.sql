WITH bucketed AS (
    SELECT *, time_bucket(to_minutes(step_mins), audit_time - INTERVAL 1 MICROSECOND, checkpoint_value)
                  AS interval_start
    FROM timed_rows
    WHERE checkpoint_value IS NOT NULL
)
SELECT task_name, table_name, interval_start, interval_start + to_minutes(step_mins) AS interval_end,
       count(*) FILTER (is_source) AS source_count, count(*) FILTER (is_live) AS target_count,
       source_count - target_count AS diff_count,
       if(diff_count = 0, 'PASSED', 'FAILED') AS recon_status
FROM bucketed
GROUP BY task_name, table_name, interval_start, step_mins
