WITH judged AS (
    SELECT task_name, in_scope, TIMESTAMP '2024-04-01 06:00:00' AS run_time,
           coalesce(CASE compared_by
               WHEN 'ALL' THEN true
               WHEN 'NUMBER' THEN changed_ymd <= strftime(run_time, '%Y%m%d')::INT
               ELSE date_trunc(compared_by, audit_time) <= date_trunc(compared_by, run_time)
           END, false) AS reached
    FROM listed_rows
    WHERE timed AND is_source
)
SELECT task_name, checkpoint_value, step_mins,
       len(generate_series(checkpoint_value, TIMESTAMP '2024-04-01 06:00:00', to_minutes(step_mins)))
           AS runs_due,
       count(*) FILTER (in_scope) AS checked_rows,
       count(*) FILTER (reached AND NOT in_scope) AS waiting_rows,
       count(*) FILTER (NOT reached AND NOT in_scope) AS unreached_rows
FROM project_steps LEFT JOIN judged USING (task_name)
WHERE checkpoint_value IS NOT NULL
GROUP BY task_name, checkpoint_value, step_mins
