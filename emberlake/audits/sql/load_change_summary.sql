WITH picked_detections AS (
    SELECT *, [bright_ti4, satellite, confidence, frp, daynight] AS content
    FROM bronze_detections
    QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude, acq_date, acq_time, sensor_source, _ingested_at
        ORDER BY bright_ti4 DESC, satellite DESC, confidence DESC, frp DESC, daynight DESC
    ) = 1
), picked AS (
    SELECT 'events' AS feed, _ingested_at, content, earlier FROM events_per_load
    UNION ALL
    SELECT 'detections', _ingested_at, content,
           lag(content) OVER (PARTITION BY latitude, longitude, acq_date, acq_time, sensor_source ORDER BY _ingested_at)
    FROM picked_detections
), sizes AS (
    SELECT replace(table_name, 'bronze_', '') AS feed, _ingested_at, sum(n_rows)::BIGINT AS n_rows
    FROM load_history
    GROUP BY ALL
)
SELECT feed, _ingested_at, n_rows, count(*) AS n_keys, count(*) - count(earlier) AS n_new,
       count(earlier) FILTER (content IS DISTINCT FROM earlier) AS n_changed,
       count(earlier) FILTER (content IS NOT DISTINCT FROM earlier) AS n_unchanged
FROM picked JOIN sizes USING (feed, _ingested_at)
GROUP BY ALL
