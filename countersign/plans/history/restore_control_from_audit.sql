WITH counted_checks AS (
    SELECT * FROM past_checks
    QUALIFY bool_and(source_count IS NOT NULL AND target_count IS NOT NULL)
        OVER (PARTITION BY task_name, job_started_at)
),
highest AS (
    SELECT task_name, max(checkpoint_value) AS reached
    FROM counted_checks SEMI JOIN projects USING (task_name)
    GROUP BY task_name
    HAVING reached IS NOT NULL
)
SELECT coalesce(c.task_name, h.task_name) AS task_name,
       CASE WHEN c.task_name IS NULL THEN 'INSERTED'
            WHEN reached IS NOT NULL AND (c.last_upd_value IS NULL OR c.last_upd_value < reached)
                THEN 'UPDATED'
            ELSE 'KEPT' END AS action,
       c.last_upd_value AS previous_value,
       if(action = 'KEPT', c.last_upd_value, reached) AS last_upd_value
FROM recon_control c FULL JOIN highest h ON h.task_name = c.task_name
