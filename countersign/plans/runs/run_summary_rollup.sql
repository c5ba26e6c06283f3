WITH levels AS (
    SELECT 'PROJECT_ROUTE' AS level, task_name, route, diff_count FROM checkpoint_verdicts
    UNION ALL SELECT 'PROJECT', task_name, '', diff_count FROM checkpoint_verdicts
    UNION ALL SELECT 'ROUTE', '', route, diff_count FROM checkpoint_verdicts
    UNION ALL SELECT 'TOTAL', '', '', diff_count FROM checkpoint_verdicts
)
SELECT level, task_name, route, count(*) AS table_count,
       count(*) FILTER (diff_count IS NULL) AS error_tables,
       count(*) FILTER (diff_count = 0) AS passed_tables,
       count(*) FILTER (diff_count <> 0) AS mismatched_tables,
       coalesce(sum(diff_count) FILTER (diff_count > 0), 0)::BIGINT AS rows_short,
       coalesce(-sum(diff_count) FILTER (diff_count < 0), 0)::BIGINT AS rows_surplus,
       passed_tables / table_count AS pass_rate
FROM levels
GROUP BY level, task_name, route
