WITH marked AS (
    SELECT *, max(job_started_at) FILTER (NOT failed) OVER history AS last_passed_at
    FROM past_checks
    WINDOW history AS (PARTITION BY task_name, table_name)
),
latest AS (
    SELECT *, count(*) FILTER (last_passed_at IS NULL OR job_started_at > last_passed_at) OVER history
                  AS later_checks
    FROM marked
    WINDOW history AS (PARTITION BY task_name, table_name)
    QUALIFY job_started_at = max(job_started_at) OVER history
)
SELECT task_name, table_name, route IS NOT NULL AS is_listed,
       CASE WHEN job_started_at IS NULL THEN 'NEVER_CHECKED'
            WHEN source_count = target_count THEN 'PASSED'
            WHEN source_count <> target_count THEN 'FAILED'
            ELSE 'ERROR' END AS table_status,
       job_started_at AS last_checked_at, source_count - target_count AS diff_count, last_passed_at,
       coalesce(later_checks, 0) AS failures_since
FROM listed FULL JOIN latest USING (task_name, table_name)
