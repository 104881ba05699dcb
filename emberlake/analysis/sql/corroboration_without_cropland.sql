WITH on_cropland AS (
    SELECT region_name, day, count(*) AS n
    FROM located_detections
    SEMI JOIN (SELECT * FROM detection_land_use WHERE land_use = 'cropland') USING (latitude, longitude)
    GROUP BY ALL
), regions AS (
    SELECT region_name, sum(m.n_detections)::BIGINT AS n_detections, coalesce(sum(n), 0)::BIGINT AS n_cropland,
           count(*) FILTER (has_events) AS event_days, count(*) FILTER (corroborated) AS corroborated_days,
           count(*) FILTER (has_events AND m.n_detections > coalesce(n, 0)) AS non_crop_days
    FROM corroboration_mart AS m LEFT JOIN on_cropland USING (region_name, day)
    WHERE day BETWEEN '2025-06-01' AND '2025-06-30'
    GROUP BY ALL
)
SELECT *, corroborated_days / nullif(event_days, 0) AS rate_all, non_crop_days / nullif(event_days, 0) AS rate_non_crop
FROM regions
