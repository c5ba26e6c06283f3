WITH bucketed AS (
    SELECT *, time_bucket(to_minutes(step_mins), audit_time - INTERVAL 1 MICROSECOND, checkpoint_value)
                  + to_minutes(step_mins) AS interval_end
    FROM timed_rows
    WHERE is_live AND checkpoint_value IS NOT NULL
)
SELECT task_name, table_name, interval_end,
       count(*) FILTER (loaded_at > interval_end + INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (loaded_at <= interval_end + INTERVAL 1 HOUR) AS on_time_rows,
       max(loaded_at) AS last_loaded_at
FROM bucketed
GROUP BY ALL
HAVING late_rows > 0
