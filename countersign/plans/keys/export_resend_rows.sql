WITH live AS (
    SELECT task_name, table_name, row_id, audit_time FROM listed_rows WHERE is_live
)
SELECT task_name, table_name, row_id,
       if(EXISTS (SELECT 1 FROM live t WHERE t.task_name = s.task_name
                  AND t.table_name = s.table_name AND t.row_id = s.row_id), 'UPDATE', 'INSERT') AS action,
       audit_time, payload
FROM listed_rows s
WHERE is_source AND in_scope AND checkpoint_value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM live t WHERE t.task_name = s.task_name AND t.table_name = s.table_name
                  AND t.row_id = s.row_id AND t.audit_time IS NOT DISTINCT FROM s.audit_time)
