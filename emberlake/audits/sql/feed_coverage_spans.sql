WITH own_days AS (
    SELECT 'events' AS feed, NULL::VARCHAR AS sensor_source, event_date AS day, count(*) AS n
    FROM silver_events WHERE event_date IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'detections', sensor_source, make_timestamp(epoch_us(acq_datetime))::DATE, count(*)
    FROM silver_detections WHERE acq_datetime IS NOT NULL GROUP BY ALL
), days AS (
    FROM own_days
    UNION ALL
    SELECT 'overlap', NULL, day, sum(n) FROM own_days GROUP BY day HAVING count(DISTINCT feed) = 2
), marked AS (
    SELECT *, if(lag(day) OVER (PARTITION BY feed, sensor_source ORDER BY day) = day - 1, NULL, day) AS opening,
           max(day) OVER (PARTITION BY feed, sensor_source) AS edge
    FROM days
), spanned AS (
    SELECT *, max(opening) OVER (PARTITION BY feed, sensor_source ORDER BY day) AS first_day FROM marked
)
SELECT feed, sensor_source, first_day, max(day) AS last_day, count(*)::INT AS n_days,
       count(*) FILTER (day BETWEEN '2025-06-01' AND '2025-06-30')::INT AS window_days, sum(n)::BIGINT AS n_rows,
       if(feed <> 'overlap' AND max(day) = max(edge), max(day) + 1, NULL) AS next_fetch_day
FROM spanned
GROUP BY feed, sensor_source, first_day
