WITH newest AS (
    SELECT task_name, table_name, row_id, is_source, epoch_us(max(audit_time)) AS micros
    FROM timed_rows
    GROUP BY task_name, table_name, row_id, is_source
)
SELECT task_name, table_name, (t.micros - s.micros) / 1000000 AS shift_seconds, count(*) AS shifted_keys,
       (sum(count(*)) OVER (PARTITION BY task_name, table_name))::BIGINT AS compared_keys
FROM newest s JOIN newest t USING (task_name, table_name, row_id)
WHERE s.is_source AND NOT t.is_source
GROUP BY task_name, table_name, t.micros - s.micros
QUALIFY shift_seconds <> 0 AND shifted_keys > greatest(1, compared_keys / 2)
