SELECT region_name, day, n_events, median(n_detections) OVER (PARTITION BY region_name) AS usual_detections,
       exp(-usual_detections) AS chance_of_none
FROM region_calendar
WHERE year(day) = 2025
QUALIFY n_detections = 0 AND chance_of_none < 0.01
