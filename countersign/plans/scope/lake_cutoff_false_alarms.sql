WITH counts AS (
    SELECT task_name, table_name,
           count(*) FILTER (is_source AND in_scope) AS source_count,
           count(*) FILTER (is_live AND in_scope) AS lake_rule_count,
           count(*) FILTER (is_live AND CASE
               WHEN l.field = 'changed_ymd' THEN in_scope
               WHEN upper(l.db_type) = 'TERADATA' THEN audit_time::DATE <= l.checkpoint_value::DATE
               ELSE audit_time <= l.checkpoint_value END) AS source_rule_count
    FROM listed l LEFT JOIN listed_rows USING (task_name, table_name)
    WHERE l.timed AND l.route = 'HIVE' AND l.checkpoint_value IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN source_count = lake_rule_count AND source_count = source_rule_count THEN 'PASSED'
               WHEN source_count = source_rule_count THEN 'FALSE_ALARM'
               WHEN source_count = lake_rule_count THEN 'FALSE_PASS'
               ELSE 'FAILED' END AS finding
FROM counts
