WITH dated AS (
    SELECT *, date_trunc('month', job_started_at)::DATE AS month_start FROM past_checks
),
months AS (
    SELECT task_name, month_start, count(DISTINCT job_started_at) AS run_count, count(*) AS check_count,
           count(*) FILTER (NOT failed) AS passed_checks,
           count(*) FILTER (source_count IS NULL OR target_count IS NULL) AS error_checks,
           passed_checks / check_count AS pass_rate
    FROM dated
    GROUP BY task_name, month_start
),
worst AS (
    SELECT task_name, month_start, table_name
    FROM dated
    WHERE failed
    GROUP BY task_name, month_start, table_name
    QUALIFY row_number() OVER (PARTITION BY task_name, month_start ORDER BY count(*) DESC, table_name) = 1
)
SELECT m.*, p.pass_rate AS previous_rate, w.table_name AS worst_table
FROM months m
LEFT JOIN months p ON p.task_name = m.task_name AND p.month_start + INTERVAL 1 MONTH = m.month_start
LEFT JOIN worst w ON w.task_name = m.task_name AND w.month_start = m.month_start
