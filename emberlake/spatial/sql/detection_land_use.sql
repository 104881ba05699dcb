WITH parcels AS (
    SELECT *, list_transform(rings[1], lambda p: p[1]) AS xs, list_transform(rings[1], lambda p: p[2]) AS ys
    FROM land_parcels
), candidates AS (
    SELECT x, y, parcel_id, unnest(rings) AS ring
    FROM (SELECT DISTINCT x, y FROM latest_detections)
    JOIN parcels ON x BETWEEN list_min(xs) AND list_max(xs) AND y BETWEEN list_min(ys) AND list_max(ys)
), hits AS (
    SELECT x, y, parcel_id
    FROM (SELECT x, y, parcel_id, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM candidates)
    GROUP BY x, y, parcel_id
    HAVING count(*) FILTER ((a[2] > y) <> (b[2] > y) AND x < a[1] + (b[1] - a[1]) * (y - a[2]) / (b[2] - a[2])) % 2 = 1
        OR bool_or((b[1] - a[1]) * (y - a[2]) = (b[2] - a[2]) * (x - a[1])
                   AND (x - a[1]) * (x - b[1]) <= 0 AND (y - a[2]) * (y - b[2]) <= 0)
)
SELECT latitude, longitude, acq_date, acq_time, sensor_source, parcel_id, land_use
FROM latest_detections
LEFT JOIN (SELECT x, y, min(parcel_id) AS parcel_id FROM hits GROUP BY ALL) USING (x, y)
LEFT JOIN land_parcels USING (parcel_id)
