SELECT 'RECON_' || task_name || '_' || table_name || '_20240401060000' AS recon_id,
       recon_id AS job_id, db_name AS lake_db, source_schema, table_name AS source_table,
       if(route = 'HIVE', db_name, target_schema) AS target_db, target_table,
       TIMESTAMP '2024-04-01 06:00:00' AS job_started_at, job_started_at AS recon_started_at,
       'COUNT' AS check_type, source_count, target_count, diff_count, job_started_at AS recorded_at,
       nullif(concat_ws('; ',
           'source: ' || CASE WHEN NOT source_exists THEN 'TABLE_NOT_FOUND'
                              WHEN unknown_column THEN 'UNKNOWN_AUDIT_COLUMN' END,
           'target: ' || CASE WHEN NOT target_exists THEN 'TABLE_NOT_FOUND'
                              WHEN unknown_column THEN 'UNKNOWN_AUDIT_COLUMN' END), '') AS remark,
       'part-files' AS file_kind, 0::BIGINT AS file_count,
       source_count AS source_total, target_count AS target_total, job_status,
       audit_column, audit_col_type, checkpoint_value, recon_status
FROM checkpoint_verdicts
