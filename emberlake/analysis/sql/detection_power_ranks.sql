SELECT latitude, longitude, acq_date, acq_time, sensor_source, power AS frp,
       rank() OVER (ORDER BY power) + (count(*) OVER (PARTITION BY power) - 1) / 2 AS power_rank,
       rank() OVER (PARTITION BY sensor_source ORDER BY power)
           + (count(*) OVER (PARTITION BY sensor_source, power) - 1) / 2 AS sensor_rank
FROM latest_detections
WHERE power IS NOT NULL
