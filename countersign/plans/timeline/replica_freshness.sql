WITH plausible AS (
    SELECT task_name, table_name, is_source, audit_time,
           max(audit_time) FILTER (is_live) OVER (PARTITION BY task_name, table_name) AS newest_copy
    FROM timed_rows
    WHERE audit_time <= TIMESTAMP '2024-04-01 06:00:00'
)
SELECT task_name, table_name, max(audit_time) FILTER (is_source) AS source_newest,
       max(newest_copy) AS target_newest,
       (epoch_us(source_newest) - epoch_us(target_newest)) / 1000000 AS lag_seconds,
       count(*) FILTER (is_source AND (newest_copy IS NULL OR audit_time > newest_copy)) AS pending_rows
FROM listed LEFT JOIN plausible USING (task_name, table_name)
WHERE timed
GROUP BY task_name, table_name
