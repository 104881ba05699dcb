WITH baselines AS (
    SELECT region_name, avg(n_detections) AS baseline_mean, stddev_samp(n_detections) AS baseline_stddev
    FROM region_calendar
    WHERE year(day) = 2024
    GROUP BY ALL
)
SELECT *, n_detections - baseline_mean AS excess, excess / nullif(baseline_stddev, 0) AS z_score,
       n_events > 0 AND excess > 0 AS corroborated_above_baseline
FROM region_calendar JOIN baselines USING (region_name)
WHERE year(day) = 2025
