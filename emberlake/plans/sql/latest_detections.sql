SELECT * FROM typed_detections
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, acq_date, acq_time, sensor_source
    ORDER BY _ingested_at DESC, bright_ti4 DESC, satellite DESC, confidence DESC, frp DESC, daynight DESC
) = 1
