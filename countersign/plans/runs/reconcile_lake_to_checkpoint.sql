SELECT task_name, table_name, target_schema, target_table, checkpoint_value,
       source_count, target_count, diff_count, job_status, recon_status, next_checkpoint
FROM checkpoint_verdicts
WHERE upper(target_type) = 'HIVE'
