SELECT task_name, table_name, l.route,
       if(l.source_exists, count(*) FILTER (is_source), NULL) AS source_count,
       if(l.target_exists, count(*) FILTER (is_live), NULL) AS target_count,
       source_count - target_count AS diff_count,
       target_count / nullif(source_count, 0) AS loaded_share,
       if(diff_count = 0, 'PASSED', 'FAILED') AS recon_status
FROM listed l LEFT JOIN listed_rows USING (task_name, table_name)
GROUP BY task_name, table_name, l.route, l.source_exists, l.target_exists
