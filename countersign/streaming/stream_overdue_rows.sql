WITH changes AS (
    SELECT DISTINCT task_name, table_name, row_id, audit_time
    FROM timed_rows
    WHERE is_source AND audit_time + INTERVAL 24 HOUR <= TIMESTAMP '2024-04-01 06:00:00'
),
copies AS (
    SELECT * FROM timed_rows WHERE is_live
)
SELECT task_name, table_name, row_id, audit_time, min(loaded_at) AS first_loaded_at,
       if(first_loaded_at IS NULL, 'NEVER', 'LATE') AS delivery
FROM changes LEFT JOIN copies USING (task_name, table_name, row_id, audit_time)
GROUP BY task_name, table_name, row_id, audit_time
HAVING count(*) FILTER (loaded_at <= audit_time + INTERVAL 24 HOUR) = 0
