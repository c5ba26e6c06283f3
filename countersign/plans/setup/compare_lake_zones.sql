WITH sizes AS (
    SELECT schema_name, table_name, count(row_id) AS size
    FROM (SELECT DISTINCT * FROM table_catalog WHERE side = 'LAKE')
    LEFT JOIN lake_rows USING (schema_name, table_name)
    GROUP BY ALL
),
first_zone AS (
    SELECT left(schema_name, -4) AS db_name, table_name, size AS first_count
    FROM sizes WHERE ends_with(schema_name, '_RAW')
),
second_zone AS (
    SELECT left(schema_name, -8) AS db_name, table_name, size AS second_count
    FROM sizes WHERE ends_with(schema_name, '_RAW_ATT')
)
SELECT db_name, table_name, first_count, second_count,
       CASE WHEN first_count = second_count THEN 'EQUAL'
            WHEN first_count <> second_count THEN 'DIFFERENT'
            WHEN first_count IS NULL THEN 'ONLY_SECOND'
            ELSE 'ONLY_FIRST' END AS zone_status
FROM first_zone FULL JOIN second_zone USING (db_name, table_name)
WHERE db_name IN (SELECT db_name FROM first_zone INTERSECT SELECT db_name FROM second_zone)
