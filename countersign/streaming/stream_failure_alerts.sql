WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY task_name, table_name ORDER BY job_started_at) AS check_no
    FROM past_checks
),
streaks AS (
    SELECT *, check_no - 1 - coalesce(max(check_no) FILTER (NOT failed) OVER (
                  PARTITION BY task_name, table_name ORDER BY check_no
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS failures_before
    FROM numbered
)
SELECT task_name, table_name, job_started_at, if(failed, 'RAISED', 'CLEARED') AS alert,
       if(failed, 3, failures_before) AS failed_checks
FROM streaks
WHERE if(failed, failures_before = 2, failures_before >= 3)
