WITH places AS (
    SELECT 'adm2' AS layer_name, x, y FROM latest_events UNION SELECT 'adm2', x, y FROM latest_detections
), districts AS (
    SELECT x, y, {'no': feature_no, 'name': region_name} AS place FROM {{containing_features}}
), reports AS (
    SELECT * FROM latest_events JOIN districts USING (x, y)
), fires AS (
    SELECT * FROM latest_detections JOIN districts USING (x, y)
)
SELECT place.no AS district_no, place.name AS district_name, * EXCLUDE (place)
FROM {{daily_counts}}
WHERE day BETWEEN '2025-06-01' AND '2025-06-30'
