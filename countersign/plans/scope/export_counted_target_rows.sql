SELECT task_name, table_name, route, row_id, audit_time, loaded_at, payload
FROM listed_rows
WHERE is_live AND in_scope AND checkpoint_value IS NOT NULL
