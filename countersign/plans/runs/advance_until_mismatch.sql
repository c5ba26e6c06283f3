-- Counts every table again at every value tried.
WITH tried AS (
    SELECT task_name, checkpoint_value AS first_value, step_mins,
           unnest(generate_series(
               checkpoint_value,
               greatest(checkpoint_value, TIMESTAMP '2024-04-01 06:00:00' + to_minutes(step_mins)),
               to_minutes(step_mins))) AS value
    FROM project_steps
    WHERE task_name IN (SELECT task_name FROM listed WHERE timed)
),
differing AS (
    SELECT task_name, table_name, value
    FROM tried JOIN listed_rows USING (task_name)
    WHERE timed AND value <= TIMESTAMP '2024-04-01 06:00:00'
      AND CASE compared_by
          WHEN 'ALL' THEN true
          WHEN 'NUMBER' THEN changed_ymd <= strftime(value, '%Y%m%d')::INT
          ELSE date_trunc(compared_by, audit_time) <= date_trunc(compared_by, value)
      END
    GROUP BY ALL
    HAVING count(*) FILTER (is_source) <> count(*) FILTER (is_live)
),
stops AS (
    SELECT task_name, first_value, step_mins, value, count(table_name) AS failed_tables
    FROM tried LEFT JOIN differing USING (task_name, value)
    GROUP BY ALL
    HAVING failed_tables > 0 OR value > TIMESTAMP '2024-04-01 06:00:00'
)
SELECT task_name, if(failed_tables > 0, 'MISMATCH', 'CAUGHT_UP') AS outcome,
       date_diff('minute', first_value, value) // step_mins AS runs_passed,
       value AS next_checkpoint, failed_tables
FROM stops
QUALIFY value = min(value) OVER (PARTITION BY task_name)
