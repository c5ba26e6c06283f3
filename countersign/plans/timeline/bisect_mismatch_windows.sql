-- Counts the windows of every size, and walks down from the largest.
WITH RECURSIVE differing AS (
    SELECT task_name, table_name, hours,
           time_bucket(to_hours(hours), audit_time, TIMESTAMP '2024-01-01') AS window_start,
           count(*) FILTER (is_source) AS source_count, count(*) FILTER (is_live) AS target_count
    FROM (SELECT *, 3 << unnest(range(11)) AS hours FROM timed_rows)
    GROUP BY ALL
    HAVING source_count <> target_count
),
reached AS (
    SELECT * FROM differing WHERE hours = 128 * 24 AND window_start = TIMESTAMP '2024-01-01'
    UNION ALL
    SELECT half.*
    FROM reached whole JOIN differing half
        ON half.task_name = whole.task_name AND half.table_name = whole.table_name
        AND half.hours * 2 = whole.hours
        AND half.window_start IN (whole.window_start, whole.window_start + to_hours(half.hours))
)
SELECT task_name, table_name, window_start, window_start + INTERVAL 3 HOUR AS window_end,
       source_count, target_count, source_count - target_count AS diff_count
FROM reached
WHERE hours = 3
