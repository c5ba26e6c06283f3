WITH unlisted AS (
    SELECT side, schema_name, table_name FROM table_catalog WHERE side IN ('SOURCE', 'DATABASE', 'LAKE')
    EXCEPT SELECT 'SOURCE', source_schema, table_name FROM listed
    EXCEPT SELECT target_side, target_schema, target_table FROM listed
)
SELECT side, schema_name, table_name, count(row_id) AS row_count, max(loaded_at) AS last_loaded_at
FROM unlisted LEFT JOIN stored_rows USING (side, schema_name, table_name)
GROUP BY ALL
