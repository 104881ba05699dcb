WITH fates AS (
    SELECT 'events' AS feed,
           CASE WHEN region_name IS NULL THEN 1 WHEN day IS NULL THEN 2
                WHEN day NOT BETWEEN '2025-06-01' AND '2025-06-30' THEN 3
                WHEN event_id_cnty IS NULL THEN 4 ELSE 5 END AS fate
    FROM located_events
    UNION ALL
    SELECT 'detections', CASE WHEN region_name IS NULL THEN 1 WHEN day IS NULL THEN 2 ELSE 5 END FROM located_detections
)
SELECT table_name AS feed, n_bronze, n_bronze - count(fate) AS n_superseded,
       count(*) FILTER (fate = 1) AS n_no_region, count(*) FILTER (fate = 2) AS n_no_date,
       count(*) FILTER (fate = 3) AS n_outside_window, count(*) FILTER (fate = 4) AS n_no_id,
       count(*) FILTER (fate = 5) AS n_counted,
       (SELECT coalesce(sum(if(table_name = 'events', n_events, n_detections)), 0)::BIGINT
        FROM corroboration_mart) AS n_in_mart
FROM silver_layer_build LEFT JOIN fates ON fates.feed = table_name
GROUP BY table_name, n_bronze
