WITH latest AS (
    SELECT * FROM past_checks
    QUALIFY job_started_at = max(job_started_at) OVER (PARTITION BY task_name, table_name)
),
points AS (
    SELECT task_name, table_name, source_readable, target_readable, job_started_at AS failed_at,
           coalesce(latest.checkpoint_value, listed.checkpoint_value) AS checkpoint_value
    FROM latest JOIN listed USING (task_name, table_name)
    WHERE failed
),
counts AS (
    SELECT p.task_name, p.table_name, failed_at, p.checkpoint_value,
           if(any_value(p.source_readable), count(*) FILTER (is_source), NULL) AS source_count,
           if(any_value(p.target_readable), count(*) FILTER (is_live), NULL) AS target_count
    FROM points p
    LEFT JOIN listed_rows r ON r.task_name = p.task_name AND r.table_name = p.table_name
        AND CASE compared_by
            WHEN 'ALL' THEN true
            WHEN 'NUMBER' THEN changed_ymd <= strftime(p.checkpoint_value, '%Y%m%d')::INT
            ELSE date_trunc(compared_by, audit_time) <= date_trunc(compared_by, p.checkpoint_value)
        END
    GROUP BY ALL
)
SELECT *, source_count - target_count AS diff_count,
       CASE WHEN diff_count = 0 THEN 'HEALED' WHEN diff_count <> 0 THEN 'STILL_FAILED' ELSE 'ERROR' END
           AS outcome
FROM counts
WHERE checkpoint_value IS NOT NULL
