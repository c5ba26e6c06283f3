WITH loads AS (
    SELECT side, schema_name, table_name, loaded_at,
           loaded_at - lag(loaded_at) OVER (PARTITION BY side, schema_name, table_name ORDER BY loaded_at)
               > INTERVAL 24 HOUR AS after_silence
    FROM stored_rows
    WHERE loaded_at <= TIMESTAMP '2024-04-01 06:00:00'
),
numbered AS (
    SELECT *, count(*) FILTER (after_silence)
                  OVER (PARTITION BY side, schema_name, table_name ORDER BY loaded_at) AS burst_no
    FROM loads
),
bursts AS (
    SELECT side, schema_name, table_name, min(loaded_at) AS burst_started_at,
           max(loaded_at) AS silent_from, count(*) AS burst_rows
    FROM numbered
    GROUP BY side, schema_name, table_name, burst_no
)
SELECT *, lead(burst_started_at) OVER (PARTITION BY side, schema_name, table_name ORDER BY silent_from)
              AS resumed_at
FROM bursts
QUALIFY resumed_at IS NOT NULL OR silent_from < TIMESTAMP '2024-04-01 06:00:00' - INTERVAL 24 HOUR
