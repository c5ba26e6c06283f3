WITH versions AS (
    SELECT task_name, table_name, target_schema, target_table, if(origin_on, dsn_condition, NULL) AS tag,
           row_id, audit_time, count(*) FILTER (is_source) AS at_source, count(*) FILTER (is_live) AS live,
           bool_or(is_source AND in_scope) AS wanted, bool_or(is_live AND in_scope) AS counted
    FROM listed_rows SEMI JOIN repairable USING (task_name, table_name)
    GROUP BY ALL
)
SELECT task_name, table_name, target_schema, target_table, tag AS dsn, row_id, audit_time,
       CASE WHEN at_source > 0 THEN 'DUPLICATE'
            WHEN sum(at_source) OVER same_key > 0 THEN 'STALE'
            ELSE 'ORPHAN' END AS kind,
       live - at_source AS surplus_rows, at_source AS keep_rows
FROM versions
WINDOW same_key AS (PARTITION BY task_name, table_name, row_id)
QUALIFY counted AND live > at_source
    AND (kind <> 'STALE' OR bool_or(wanted OR at_source > 0 AND live > 0) OVER same_key)
