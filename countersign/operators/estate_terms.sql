-- The notions that the jobs' statements share. Each statement is appended to this WITH clause.
WITH projects AS (
    SELECT task_name, frequency_mins,
           nullif(trim(COLUMNS(* EXCLUDE (task_name, frequency_mins)), e' \t\r\n'), '') AS "\0"
    FROM recon_projects
),
project_steps AS (
    SELECT p.*, c.last_upd_value AS checkpoint_value,
           CASE WHEN upper(db_type) = 'AS400DB2' THEN 1440
                WHEN frequency_mins IS NULL OR frequency_mins < 1 THEN 240
                ELSE frequency_mins END AS step_mins
    FROM projects p LEFT JOIN recon_control c USING (task_name)
),
lookup_lines AS (
    SELECT 'audit' AS lookup, task_name, line_no, table_name, audit_column AS value FROM audit_column_map
    UNION ALL SELECT 'name', task_name, line_no, table_name, target_table FROM target_name_map
    UNION ALL SELECT 'route', task_name, line_no, table_name, target_system FROM route_map
),
lookups AS (
    SELECT lookup, task_name, trim(table_name, e' \t\r\n') AS name,
           nullif(trim(value, e' \t\r\n'), '') AS value
    FROM lookup_lines
    QUALIFY row_number() OVER (PARTITION BY lookup, task_name, name ORDER BY line_no DESC) = 1
),
listed_names AS (
    SELECT DISTINCT task_name, trim(table_name, e' \t\r\n') AS name FROM table_lists WHERE name <> ''
),
routed AS (
    SELECT p.*, l.name AS table_name, a.value AS audit_column, coalesce(n.value, l.name) AS base_name,
           upper(CASE WHEN p.target_type LIKE '%,%' THEN r.value ELSE p.target_type END) AS route_value,
           CASE WHEN route_value IN ('SQLSERVER', 'AZURE_SQLDB') THEN 'SQLSERVER'
                WHEN route_value = 'ORACLE' THEN 'ORACLE'
                ELSE 'HIVE' END AS route
    FROM listed_names l
    JOIN project_steps p ON p.task_name = l.task_name
    LEFT JOIN lookups a ON a.lookup = 'audit' AND a.task_name = l.task_name AND a.name = l.name
    LEFT JOIN lookups n ON n.lookup = 'name' AND n.task_name = l.task_name AND n.name = l.name
    LEFT JOIN lookups r ON r.lookup = 'route' AND r.task_name = l.task_name AND r.name = l.name
),
targeted AS (
    SELECT * EXCLUDE (schema_name, target_schema), schema_name AS source_schema,
           if(route = 'HIVE', 'LAKE', 'DATABASE') AS target_side,
           CASE WHEN route <> 'HIVE' THEN target_schema
                WHEN db_name_att IS NULL THEN db_name || '_RAW'
                ELSE db_name || '_RAW_ATT' END AS target_schema,
           CASE WHEN route = 'HIVE' THEN base_name
                WHEN tbl_nm_prefix IS NOT NULL THEN tbl_nm_prefix || base_name
                ELSE base_name || coalesce(tbl_nm_suffix, '') END AS target_table,
           route <> 'HIVE' AND coalesce(enable_dsn = 'Y', false) AS origin_on,
           route <> 'HIVE' AND delete_column_name IS NOT NULL AS delete_on,
           lower(audit_column) AS field,
           coalesce(field IN ('created_at', 'updated_at', 'changed_ymd'), false) AS timed,
           audit_column IS NOT NULL AND NOT timed AS unknown_column
    FROM routed
),
listed AS (
    SELECT t.*, s.side IS NOT NULL AS source_exists, d.side IS NOT NULL AS target_exists,
           source_exists AND NOT unknown_column AS source_readable,
           target_exists AND NOT unknown_column AS target_readable
    FROM targeted t
    LEFT JOIN (SELECT DISTINCT * FROM table_catalog) s
        ON s.side = 'SOURCE' AND s.schema_name = t.source_schema AND s.table_name = t.table_name
    LEFT JOIN (SELECT DISTINCT * FROM table_catalog) d
        ON d.side = t.target_side AND d.schema_name = t.target_schema AND d.table_name = t.target_table
),
stored_rows AS (
    SELECT 'SOURCE' AS side,
           * REPLACE (created_at::VARCHAR AS created_at, updated_at::VARCHAR AS updated_at)
    FROM source_rows
    UNION ALL BY NAME
    SELECT 'DATABASE' AS side,
           * REPLACE (created_at::VARCHAR AS created_at, updated_at::VARCHAR AS updated_at)
    FROM db_target_rows
    UNION ALL BY NAME
    SELECT 'LAKE' AS side, * FROM lake_rows
),
parsed_rows AS (
    SELECT *, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?' AS time_form,
           CASE WHEN regexp_full_match(created_at, time_form) AND created_at >= '0001'
                THEN try_cast(created_at AS TIMESTAMP) END AS created_time,
           CASE WHEN regexp_full_match(updated_at, time_form) AND updated_at >= '0001'
                THEN try_cast(updated_at AS TIMESTAMP) END AS updated_time,
           CASE WHEN changed_ymd BETWEEN 10000000 AND 99999999
                THEN try_cast(regexp_replace(changed_ymd::VARCHAR, '(....)(..)(..)', '\1-\2-\3') AS TIMESTAMP)
           END AS changed_time
    FROM stored_rows
),
matched_rows AS (
    SELECT l.*, r.* EXCLUDE (schema_name, table_name)
    FROM listed l JOIN parsed_rows r
        ON r.side = 'SOURCE' AND r.schema_name = l.source_schema AND r.table_name = l.table_name
    UNION ALL
    SELECT l.*, r.* EXCLUDE (schema_name, table_name)
    FROM listed l JOIN parsed_rows r
        ON r.side = l.target_side AND r.schema_name = l.target_schema AND r.table_name = l.target_table
),
listed_rows AS (
    SELECT *, side = 'SOURCE' AS is_source,
           is_source OR NOT origin_on OR coalesce(dsn = dsn_condition, false) AS origin_ok,
           is_source OR NOT delete_on OR coalesce(delete_marker <> 'D', false) AS marker_ok,
           NOT is_source AND origin_ok AND marker_ok AS is_live,
           CASE field WHEN 'created_at' THEN created_time
                      WHEN 'updated_at' THEN updated_time
                      WHEN 'changed_ymd' THEN changed_time END AS audit_time,
           CASE WHEN audit_column IS NULL THEN 'ALL'
                WHEN field = 'changed_ymd' THEN 'NUMBER'
                WHEN side = 'LAKE' THEN 'second'
                WHEN upper(db_type) = 'TERADATA' THEN 'day'
                ELSE 'microseconds' END AS compared_by,
           coalesce(CASE compared_by
               WHEN 'ALL' THEN true
               WHEN 'NUMBER' THEN changed_ymd <= strftime(checkpoint_value, '%Y%m%d')::INT
               ELSE date_trunc(compared_by, audit_time) <= date_trunc(compared_by, checkpoint_value)
           END, false) AS in_scope
    FROM matched_rows
),
-- The source rows and live target rows that have an audit time.
timed_rows AS (
    SELECT * FROM listed_rows WHERE (is_source OR is_live) AND audit_time IS NOT NULL
),
last_edits AS (
    SELECT * FROM replica_edits
    QUALIFY row_number() OVER (PARTITION BY side, schema_name, table_name, row_id, dsn ORDER BY edit_id DESC) = 1
),
content_rows AS (
    SELECT r.*, to_json((r.row_id, created_time, updated_time, changed_ymd,
                         if(e.edit_id IS NULL, r.payload, e.payload)))::VARCHAR AS content
    FROM listed_rows r LEFT JOIN last_edits e
        ON e.side = r.side AND e.schema_name = r.target_schema AND e.table_name = r.target_table
        AND e.row_id = r.row_id AND e.dsn IS NOT DISTINCT FROM r.dsn AND e.side <> 'SOURCE'
),
repairable AS (
    SELECT * FROM listed l
    WHERE checkpoint_value IS NOT NULL AND source_readable AND target_readable
      AND NOT (origin_on AND dsn_condition IS NULL)
      AND NOT EXISTS (
          SELECT 1 FROM listed o
          WHERE o.target_side = l.target_side AND o.target_schema = l.target_schema
            AND o.target_table = l.target_table AND (o.task_name <> l.task_name OR o.table_name <> l.table_name)
            AND (NOT l.origin_on OR o.origin_on AND o.dsn_condition = l.dsn_condition))
),
checkpoint_counts AS (
    SELECT task_name, table_name,
           count(*) FILTER (is_source AND in_scope) AS source_rows_counted,
           count(*) FILTER (is_live AND in_scope) AS target_rows_counted
    FROM listed_rows GROUP BY ALL
),
checkpoint_verdicts AS (
    SELECT l.*,
           if(source_readable, coalesce(source_rows_counted, 0), NULL) AS source_count,
           if(target_readable, coalesce(target_rows_counted, 0), NULL) AS target_count,
           source_count - target_count AS diff_count,
           if(diff_count IS NULL, 'ERROR', 'SUCCESS') AS job_status,
           if(diff_count = 0, 'PASSED', 'FAILED') AS recon_status,
           if(bool_and(source_readable AND target_readable) OVER (PARTITION BY l.task_name),
              checkpoint_value + to_minutes(step_mins), checkpoint_value) AS next_checkpoint
    FROM listed l LEFT JOIN checkpoint_counts USING (task_name, table_name)
    WHERE checkpoint_value IS NOT NULL
),
check_records AS (
    SELECT *, regexp_extract(recon_id, '(?s)^RECON_(.+)_[0-9]{14}$', 1) AS both_names,
           left(both_names, length(both_names) - length(source_table) - 1) AS task_name
    FROM recon_audit
    WHERE ends_with(both_names, '_' || source_table) AND length(both_names) > length(source_table) + 1
),
past_checks AS (
    SELECT task_name, source_table AS table_name, job_started_at, source_count, target_count,
           checkpoint_value, NOT coalesce(source_count = target_count, false) AS failed,
           count(*) OVER (PARTITION BY task_name, source_table, job_started_at) AS copies
    FROM check_records
    QUALIFY row_number() OVER (
        PARTITION BY task_name, source_table, job_started_at
        ORDER BY target_count DESC NULLS LAST, source_count DESC NULLS LAST,
                 checkpoint_value DESC NULLS LAST) = 1
)
