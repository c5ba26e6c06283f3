WITH days AS (
    SELECT task_name, table_name, audit_time::DATE AS audit_date,
           count(*) FILTER (is_source) - count(*) FILTER (is_live) AS diff
    FROM timed_rows
    GROUP BY ALL
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY task_name, table_name ORDER BY audit_date)
            - row_number() OVER (PARTITION BY task_name, table_name, diff = 0 ORDER BY audit_date) AS island
    FROM days
)
SELECT task_name, table_name, min(audit_date) AS first_date, max(audit_date) AS last_date,
       count(*) AS mismatch_days,
       sum(if(diff > 0, diff, 0))::BIGINT AS rows_short,
       sum(if(diff < 0, -diff, 0))::BIGINT AS rows_surplus
FROM islands
WHERE diff <> 0
GROUP BY task_name, table_name, island
