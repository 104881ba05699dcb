-- For each detection outside all features, the features within rounding error of the least distance to an edge.
WITH places AS (
    SELECT DISTINCT 'adm1' AS layer_name, x, y FROM latest_detections WHERE abs(y) <= 90 AND abs(x) <= 180
), outside AS (
    SELECT * FROM places ANTI JOIN {{containing_features}} USING (x, y)
), feet AS (
    SELECT *, greatest(0, least(1, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1))
                                   / nullif((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1), 0))) AS along,
           x - x1 - along * (x2 - x1) AS dx, y - y1 - along * (y2 - y1) AS dy
    FROM outside JOIN boundary_edges USING (layer_name)
), nearest AS (
    SELECT x, y, sqrt(min(dx * dx + dy * dy)) AS distance_deg, feature_no, any_value(region_name) AS region_name
    FROM feet
    GROUP BY x, y, feature_no
    QUALIFY distance_deg <= min(distance_deg) OVER (PARTITION BY x, y) + 1e-9
)
SELECT latitude, longitude, acq_date, acq_time, sensor_source, distance_deg, feature_no, region_name
FROM latest_detections JOIN nearest USING (x, y)
