SELECT * FROM bronze_detections
WHERE longitude BETWEEN 22 AND 40.5 AND latitude BETWEEN 44 AND 52.5
  AND try_cast(regexp_extract(acq_date, '^\d{4}-\d\d-\d\d') AS DATE) BETWEEN '2025-06-01' AND '2025-06-30'
