WITH bronze_events AS (SELECT * FROM enlarged_events), bronze_detections AS (SELECT * FROM enlarged_detections),
names (job, layer, name) AS (
    VALUES ('silver_events', 'silver', 'events'), ('silver_detections', 'silver', 'detections'),
           ('events_by_region_week', 'gold', 'weekly'), ('corroboration_mart', 'gold', 'corroboration')
)
SELECT 'bronze' AS layer, 'events' AS table_name, count(*) AS n_rows, count(DISTINCT _ingested_at) AS n_loads
FROM bronze_events
UNION ALL
SELECT 'bronze', 'detections', count(*), count(DISTINCT _ingested_at) FROM bronze_detections
UNION ALL
SELECT layer, name, n_rows, NULL FROM {{medallion_rebuild}} JOIN names ON job = table_name
