SELECT 'events' AS table_name, (SELECT count(*) FROM bronze_events) AS n_bronze, count(*) AS n_rows,
       count(*) - count(region_name) AS n_unmatched
FROM silver_events
UNION ALL
SELECT 'detections', (SELECT count(*) FROM bronze_detections), count(*), count(*) - count(region_name)
FROM silver_detections
