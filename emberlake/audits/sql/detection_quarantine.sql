SELECT latitude, longitude, acq_date, acq_time, sensor_source, _ingested_at,
       (y BETWEEN -90 AND 90 AND x BETWEEN -180 AND 180) IS NOT TRUE AS bad_point, written_date IS NULL AS bad_date,
       (acq_time BETWEEN 0 AND 2359 AND acq_time % 100 < 60) IS NOT TRUE AS bad_time,
       (brightness >= 0 AND power >= 0) IS NOT TRUE AS bad_measure
FROM typed_detections
WHERE bad_point OR bad_date OR bad_time OR bad_measure
