SELECT l.task_name, l.table_name, count(row_id) AS all_rows,
       count(row_id) - count(audit_time) AS null_rows,
       count(*) FILTER (audit_time <= l.checkpoint_value) AS exact_rows,
       count(*) FILTER (date_trunc('second', audit_time) <= date_trunc('second', l.checkpoint_value))
           AS second_rows,
       count(*) FILTER (audit_time::DATE <= l.checkpoint_value::DATE) AS day_rows,
       if(l.field = 'changed_ymd',
          count(*) FILTER (changed_ymd <= strftime(l.checkpoint_value, '%Y%m%d')::INT), NULL)
           AS number_rows
FROM listed l
LEFT JOIN listed_rows r ON is_source AND r.task_name = l.task_name AND r.table_name = l.table_name
WHERE l.timed AND l.checkpoint_value IS NOT NULL
GROUP BY l.task_name, l.table_name, l.field
