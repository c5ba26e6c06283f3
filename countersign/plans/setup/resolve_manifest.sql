SELECT task_name, table_name, source_schema, audit_column, route, target_schema, target_table
FROM listed
