WITH lines AS (
    SELECT task_name, line_no, nullif(trim(table_name, e' \t\r\n'), '') AS table_name FROM table_lists
)
SELECT *, CASE
    WHEN task_name NOT IN (SELECT task_name FROM projects) THEN 'NO_PROJECT'
    WHEN table_name IS NULL THEN 'BLANK'
    WHEN EXISTS (SELECT 1 FROM lines e WHERE e.task_name = l.task_name
                 AND e.table_name = l.table_name AND e.line_no < l.line_no) THEN 'REPEATED'
    ELSE 'ACCEPTED' END AS line_status
FROM lines l
