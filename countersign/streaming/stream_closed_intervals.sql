WITH taken AS (
    SELECT *, time_bucket(INTERVAL 4 HOUR, audit_time - INTERVAL 1 MICROSECOND) + INTERVAL 4 HOUR
                  AS interval_end
    FROM timed_rows
    WHERE audit_time <= TIMESTAMP '2024-04-01 06:00:00'
)
SELECT task_name, table_name, interval_end,
       count(*) FILTER (is_source) AS source_count, count(*) FILTER (is_live) AS target_count,
       source_count - target_count AS diff_count,
       if(diff_count = 0, 'PASSED', 'FAILED') AS recon_status
FROM taken
WHERE interval_end + INTERVAL 1 HOUR < (SELECT max(audit_time) FROM taken WHERE is_source)
  AND interval_end + INTERVAL 1 HOUR < (SELECT max(audit_time) FROM taken WHERE is_live)
GROUP BY task_name, table_name, interval_end
