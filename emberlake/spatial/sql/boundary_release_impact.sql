WITH places AS (
    SELECT 'adm1_next' AS layer_name, 'events' AS feed, x, y, region_name AS old_name, region_code AS old_code
    FROM located_events
    UNION ALL
    SELECT 'adm1_next', 'detections', x, y, region_name, region_code FROM located_detections
)
SELECT feed, old_name, old_code, region_name AS new_name, region_code AS new_code, count(*) AS n_rows,
       (old_name, old_code) IS DISTINCT FROM (region_name, region_code) AS changed
FROM places LEFT JOIN {{containing_features}} USING (x, y)
GROUP BY ALL
