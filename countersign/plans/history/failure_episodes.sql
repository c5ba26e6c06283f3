WITH ended AS (
    SELECT *, min(job_started_at) FILTER (NOT failed)
                  OVER (PARTITION BY task_name, table_name ORDER BY job_started_at DESC) AS recovered_at
    FROM past_checks
)
SELECT task_name, table_name, min(job_started_at) AS first_failed_at,
       max(job_started_at) AS last_failed_at, count(*) AS failed_checks,
       max(abs(source_count - target_count)) AS max_abs_diff, recovered_at,
       (epoch_us(recovered_at) - epoch_us(first_failed_at)) // 60000000 AS minutes_to_recover
FROM ended
WHERE failed
GROUP BY task_name, table_name, recovered_at
