WITH readings AS (
    SELECT l.task_name, l.table_name, l.field, row_id,
           unnest(['created_at', 'updated_at', 'changed_ymd']) AS column_name,
           unnest([created_time, updated_time, changed_time]) AS value
    FROM listed l
    LEFT JOIN listed_rows r ON is_source AND r.task_name = l.task_name AND r.table_name = l.table_name
),
profiles AS (
    SELECT task_name, table_name, column_name, count(row_id) AS all_rows, count(usable) AS usable_rows,
           count(DISTINCT usable) AS distinct_times,
           min(usable) AS earliest_time, max(usable) AS latest_time,
           field IS NOT DISTINCT FROM column_name AS is_configured
    FROM (SELECT *, if(value <= TIMESTAMP '2024-04-01 06:00:00', value, NULL) AS usable FROM readings)
    GROUP BY ALL
)
SELECT *, usable_rows = greatest(1, max(usable_rows) OVER (PARTITION BY task_name, table_name)) AS is_best
FROM profiles
