SELECT task_name, table_name, job_started_at, copies, source_count, target_count,
       source_count - target_count AS diff_count,
       if(diff_count IS NULL, 'ERROR', 'SUCCESS') AS job_status,
       if(diff_count = 0, 'PASSED', 'FAILED') AS recon_status
FROM past_checks
