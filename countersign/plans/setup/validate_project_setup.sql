SELECT task_name, '' AS table_name, 'NO_CHECKPOINT' AS problem FROM project_steps
WHERE checkpoint_value IS NULL
UNION ALL SELECT task_name, '', 'NO_TABLES' FROM projects
WHERE task_name NOT IN (SELECT task_name FROM listed)
UNION ALL SELECT task_name, '', 'UNKNOWN_DB_TYPE' FROM projects
WHERE upper(coalesce(db_type, '')) NOT IN ('ORACLE', 'SQLSERVER', 'MYSQL', 'AS400DB2', 'TERADATA')
UNION ALL SELECT task_name, '', 'ORIGIN_UNSET' FROM projects
WHERE enable_dsn = 'Y' AND dsn_condition IS NULL
UNION ALL SELECT task_name, table_name, 'SOURCE_MISSING' FROM listed WHERE NOT source_exists
UNION ALL SELECT task_name, table_name, 'TARGET_MISSING' FROM listed WHERE NOT target_exists
UNION ALL SELECT task_name, table_name, 'UNKNOWN_AUDIT_COLUMN' FROM listed WHERE unknown_column
UNION ALL SELECT task_name, table_name, 'UNKNOWN_ROUTE' FROM listed
WHERE route_value NOT IN ('HIVE', 'ORACLE', 'SQLSERVER', 'AZURE_SQLDB')
UNION ALL SELECT task_name, table_name, 'SHARED_TARGET' FROM listed l
WHERE NOT origin_on AND EXISTS (
    SELECT 1 FROM listed o
    WHERE o.target_side = l.target_side AND o.target_schema = l.target_schema
      AND o.target_table = l.target_table
      AND (o.task_name <> l.task_name OR o.table_name <> l.table_name))
