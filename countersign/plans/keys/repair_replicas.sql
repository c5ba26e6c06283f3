WITH keys AS (
    SELECT task_name, table_name,
           bool_or(in_scope) AND list_sort(list(content) FILTER (is_source))
               IS DISTINCT FROM list_sort(list(content) FILTER (is_live)) AS repaired,
           count(*) FILTER (is_source) AS at_source, count(*) FILTER (is_live) AS live,
           count(*) FILTER (is_source AND in_scope) AS source_counted,
           count(*) FILTER (is_live AND in_scope) AS live_counted,
           count(*) FILTER (is_source AND if(
               target_side = 'LAKE' AND compared_by IN ('day', 'microseconds'),
               date_trunc('second', audit_time) <= date_trunc('second', checkpoint_value), in_scope)
           ) AS copies_counted
    FROM content_rows WHERE is_source OR is_live
    GROUP BY task_name, table_name, row_id
)
SELECT task_name, table_name, count(*) FILTER (repaired) AS repaired_keys,
       coalesce(sum(live) FILTER (repaired), 0)::BIGINT AS removed_rows,
       coalesce(sum(at_source) FILTER (repaired), 0)::BIGINT AS added_rows,
       coalesce(sum(source_counted), 0)::BIGINT AS source_count,
       coalesce(sum(live_counted), 0)::BIGINT AS count_before,
       coalesce(sum(if(repaired, copies_counted, live_counted)), 0)::BIGINT AS count_after,
       if(count_after = source_count, 'PASSED', 'FAILED') AS recon_status
FROM repairable LEFT JOIN keys USING (task_name, table_name)
GROUP BY task_name, table_name
