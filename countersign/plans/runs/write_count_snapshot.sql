WITH sides AS (
    SELECT *, unnest(['SOURCE', 'TARGET']) AS side FROM checkpoint_verdicts
),
limits AS (
    SELECT *, CASE
        WHEN field = 'changed_ymd' THEN strftime(checkpoint_value, '%Y%m%d')
        WHEN side = 'TARGET' AND route = 'HIVE' THEN strftime(checkpoint_value, '%Y-%m-%d %H:%M:%S.999999')
        WHEN upper(db_type) = 'TERADATA' THEN strftime(checkpoint_value, '%Y-%m-%d 23:59:59.999999')
        ELSE checkpoint_value::VARCHAR END AS last_value
    FROM sides
)
SELECT 'RECON_' || task_name || '_20240401060000' AS run_id, task_name, table_name, side,
       if(side = 'SOURCE', source_schema || '.' || table_name, target_schema || '.' || target_table)
           AS relation,
       coalesce(nullif(concat_ws(' AND ',
           audit_column || ' <= ' || last_value,
           if(side = 'TARGET' AND origin_on,
              'dsn = ' || coalesce('''' || dsn_condition || '''', 'NULL'), NULL),
           if(side = 'TARGET' AND delete_on, delete_column_name || ' <> ''D''', NULL)), ''), 'all rows')
           AS predicate,
       if(side = 'SOURCE', source_count, target_count) AS row_count
FROM limits
