WITH judged AS (
    SELECT *, CASE field WHEN 'created_at' THEN created_at
                         WHEN 'updated_at' THEN updated_at
                         ELSE changed_ymd::VARCHAR END AS stored_value,
           CASE WHEN stored_value IS NULL THEN 'MISSING'
                WHEN audit_time IS NULL THEN 'MALFORMED'
                WHEN audit_time > TIMESTAMP '2024-04-01 06:00:00' THEN 'FUTURE' END AS reason
    FROM listed_rows
    WHERE timed AND (is_source OR is_live)
)
SELECT task_name, table_name, if(is_source, 'SOURCE', 'TARGET') AS side, row_id, reason,
       if(reason = 'MALFORMED', stored_value, NULL) AS raw_value
FROM judged
WHERE reason IS NOT NULL
