WITH users AS (
    SELECT * FROM listed WHERE origin_on
),
claimed AS (
    SELECT target_schema, target_table, dsn_condition AS dsn, count(*) AS claims,
           sum((SELECT count(*) FROM source_rows s
                WHERE s.schema_name = u.source_schema AND s.table_name = u.table_name)) AS sent
    FROM users u
    WHERE dsn_condition IS NOT NULL
    GROUP BY ALL
),
found AS (
    SELECT target_schema, target_table, coalesce(r.dsn, '') AS dsn,
           count(*) FILTER (NOT filtered OR delete_marker <> 'D') AS received
    FROM (SELECT target_schema, target_table, bool_or(delete_on) AS filtered FROM users GROUP BY ALL)
    JOIN db_target_rows r ON r.schema_name = target_schema AND r.table_name = target_table
    GROUP BY ALL
)
SELECT target_schema, target_table, dsn, coalesce(claimed.claims, 0) AS claims,
       coalesce(sent, 0)::BIGINT AS source_count, coalesce(received, 0) AS target_count,
       CASE WHEN claimed.claims IS NULL THEN 'UNCLAIMED'
            WHEN source_count = target_count THEN 'PASSED'
            ELSE 'FAILED' END AS origin_status
FROM claimed FULL JOIN found USING (target_schema, target_table, dsn)
