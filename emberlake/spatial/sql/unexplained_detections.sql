SELECT latitude, longitude, acq_date, acq_time, sensor_source, acq_datetime, power AS frp, region_name
FROM located_detections AS d
WHERE region_name IS NOT NULL AND day BETWEEN '2025-06-01' AND '2025-06-30' AND NOT EXISTS (
    SELECT 1 FROM event_fire_distances
    WHERE fire_x = d.x AND fire_y = d.y AND fire_day = d.day AND km <= 5 AND lag BETWEEN 0 AND 2
)
