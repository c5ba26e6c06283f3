WITH running AS (
    SELECT task_name, table_name, audit_time,
           sum(if(is_source, 1, -1)) OVER (PARTITION BY task_name, table_name ORDER BY audit_time) AS diff
    FROM timed_rows
)
SELECT task_name, table_name,
       min(audit_time) FILTER (diff <> 0) AS first_diverged_at,
       max(audit_time) FILTER (diff = 0) AS last_agreed_at,
       coalesce(max(abs(diff)), 0)::BIGINT AS max_abs_diff,
       coalesce(arg_max(diff, audit_time), 0)::BIGINT AS final_diff
FROM listed LEFT JOIN running USING (task_name, table_name)
WHERE timed
GROUP BY ALL
