WITH runs AS (
    SELECT task_name, job_started_at, max(checkpoint_value) AS checkpoint_value
    FROM past_checks
    GROUP BY task_name, job_started_at
)
SELECT *, max(checkpoint_value) OVER (PARTITION BY task_name ORDER BY job_started_at
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_high,
       CASE WHEN checkpoint_value IS NULL THEN 'MISSING'
            WHEN checkpoint_value < previous_high THEN 'REWOUND'
            WHEN checkpoint_value = previous_high THEN 'HELD' END AS fault
FROM runs
QUALIFY fault IS NOT NULL
