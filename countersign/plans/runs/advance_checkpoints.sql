SELECT task_name, checkpoint_value + to_minutes(step_mins) AS last_upd_value,
       TIMESTAMP '2024-04-01 06:00:00' AS recon_datetime, db_type AS source_db_type, audit_col_type
FROM project_steps
WHERE checkpoint_value IS NOT NULL
UNION ALL BY NAME
SELECT * FROM recon_control
WHERE last_upd_value IS NULL OR task_name NOT IN (SELECT task_name FROM projects)
