WITH reports AS (SELECT *, region_name AS place FROM located_events WHERE day BETWEEN '2025-06-01' AND '2025-06-30'),
     fires AS (SELECT *, region_name AS place FROM located_detections)
SELECT place AS region_name, * EXCLUDE (place) FROM {{daily_counts}}
