WITH points AS (
    SELECT run_no::INT AS run_no, task_name, table_name, source_readable, target_readable,
           checkpoint_value + (next_checkpoint - checkpoint_value) * (run_no - 1) AS checkpoint_value
    FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM checkpoint_verdicts)
),
counts AS (
    SELECT run_no, p.task_name, p.table_name, p.checkpoint_value,
           if(any_value(p.source_readable), count(*) FILTER (is_source), NULL) AS source_count,
           if(any_value(p.target_readable), count(*) FILTER (is_live), NULL) AS target_count
    FROM points p
    LEFT JOIN listed_rows r ON r.task_name = p.task_name AND r.table_name = p.table_name
        AND CASE compared_by
            WHEN 'ALL' THEN true
            WHEN 'NUMBER' THEN changed_ymd <= strftime(p.checkpoint_value, '%Y%m%d')::INT
            ELSE date_trunc(compared_by, audit_time) <= date_trunc(compared_by, p.checkpoint_value)
        END
    GROUP BY ALL
)
SELECT *, source_count - target_count AS diff_count,
       if(diff_count IS NULL, 'ERROR', 'SUCCESS') AS job_status,
       if(diff_count = 0, 'PASSED', 'FAILED') AS recon_status
FROM counts
