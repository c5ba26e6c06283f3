SELECT task_name, table_name, job_started_at,
       lag(job_started_at) OVER history AS previous_started_at,
       lag(source_count) OVER history - source_count AS source_drop,
       lag(target_count) OVER history - target_count AS target_drop,
       coalesce(source_drop = target_drop, false) AS target_followed
FROM past_checks
WHERE source_count IS NOT NULL AND checkpoint_value IS NOT NULL
WINDOW history AS (PARTITION BY task_name, table_name ORDER BY job_started_at)
QUALIFY source_drop > 0 AND checkpoint_value >= lag(checkpoint_value) OVER history
