SELECT 'silver_events' AS table_name, count(*) AS n_rows, count(DISTINCT region_name) AS n_regions,
       coalesce(sum(fatalities), 0)::BIGINT AS fatalities, NULL::DOUBLE AS total_frp
FROM silver_events
UNION ALL
SELECT 'silver_detections', count(*), count(DISTINCT region_name), NULL, coalesce(sum(frp), 0) FROM silver_detections
UNION ALL
SELECT 'events_by_region_week', count(*), count(DISTINCT region_name), coalesce(sum(fatalities), 0)::BIGINT, NULL
FROM events_by_region_week
UNION ALL
SELECT 'corroboration_mart', count(*), count(DISTINCT region_name), coalesce(sum(fatalities), 0)::BIGINT,
       coalesce(sum(total_frp), 0)
FROM corroboration_mart
