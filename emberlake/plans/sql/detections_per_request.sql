WITH hits AS (
    SELECT request_id, day, power
    FROM backfill_requests JOIN latest_detections USING (sensor_source)
    WHERE x BETWEEN west AND east AND y BETWEEN south AND north AND NOT isnan(east) AND NOT isnan(north)
      AND day >= start_date AND day - start_date < total_days
)
SELECT request_id, count(day) AS n_detections, count(DISTINCT day) AS n_active_days,
       coalesce(sum(power), 0) AS total_frp, max(power) AS max_frp
FROM backfill_requests LEFT JOIN hits USING (request_id)
GROUP BY ALL
