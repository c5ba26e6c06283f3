WITH spans AS (
    SELECT task_name, table_name, min(job_started_at) AS first_at, max(job_started_at) AS last_at
    FROM past_checks
    GROUP BY ALL
),
expected AS (
    SELECT task_name, job_started_at, table_name
    FROM (SELECT DISTINCT task_name, job_started_at FROM past_checks) JOIN spans USING (task_name)
    WHERE job_started_at BETWEEN first_at AND last_at
)
SELECT task_name, job_started_at, table_name,
       count(*) OVER one_run AS expected_tables, count(copies) OVER one_run AS recorded_tables
FROM expected LEFT JOIN past_checks USING (task_name, job_started_at, table_name)
WINDOW one_run AS (PARTITION BY task_name, job_started_at)
QUALIFY copies IS NULL
