SELECT y AS latitude, x AS longitude, acq_datetime, acq_date, brightness AS bright_ti4, power AS frp,
       confidence, daynight, satellite, sensor_source, region_name, region_code
FROM located_detections
