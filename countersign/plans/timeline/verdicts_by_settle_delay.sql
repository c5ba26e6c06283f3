WITH delays AS (
    SELECT task_name, table_name, unnest([0, 15, 60, 240, 1440]) AS delay_mins
    FROM listed
    WHERE timed AND checkpoint_value IS NOT NULL
),
counted AS (
    SELECT * FROM listed_rows WHERE in_scope
)
SELECT task_name, table_name, delay_mins, count(*) FILTER (is_source) AS source_count,
       count(*) FILTER (is_live AND loaded_at <= checkpoint_value + to_minutes(delay_mins)) AS target_count,
       count(*) FILTER (is_live AND loaded_at > checkpoint_value + to_minutes(delay_mins)) AS late_rows,
       source_count - target_count AS diff_count,
       if(diff_count = 0, 'PASSED', 'FAILED') AS recon_status
FROM delays LEFT JOIN counted USING (task_name, table_name)
GROUP BY task_name, table_name, delay_mins
