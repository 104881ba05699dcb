-- The detections that the cause model scores, with their last verdict and their part in the training.
WITH verdicts AS (
    SELECT (latitude, longitude, acq_date, acq_time, sensor_source) AS detection, arg_max(cause, review_id) AS cause
    FROM fire_reviews
    WHERE cause IS NOT NULL
    GROUP BY ALL
)
SELECT latitude, longitude, acq_date, acq_time, sensor_source,
       CASE WHEN cause IS NULL THEN 'unlabelled' WHEN day < '2025-06-21' THEN 'train' ELSE 'test' END AS split,
       cause AS reviewed_cause
FROM latest_detections
LEFT JOIN verdicts ON detection IS NOT DISTINCT FROM (latitude, longitude, acq_date, acq_time, sensor_source)
WHERE day IS NOT NULL
