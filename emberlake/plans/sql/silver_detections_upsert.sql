WITH held AS (
    SELECT (latitude, longitude, acq_date, acq_time, sensor_source) AS id, max(_ingested_at) AS since
    FROM bronze_detections
    GROUP BY ALL
)
SELECT y AS latitude, x AS longitude, acq_datetime, acq_date, brightness AS bright_ti4, power AS frp,
       confidence, daynight, satellite, sensor_source, region_name, region_code, acq_time, _ingested_at,
       CASE WHEN since IS NULL THEN 'inserted' WHEN _ingested_at > since THEN 'updated' ELSE 'kept' END AS outcome
FROM (WITH bronze_detections AS (SELECT * FROM enlarged_detections) SELECT * FROM {{located_detections}}) AS d
LEFT JOIN held ON id IS NOT DISTINCT FROM (d.latitude, d.longitude, acq_date, acq_time, sensor_source)
