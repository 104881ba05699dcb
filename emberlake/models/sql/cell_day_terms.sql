-- The observations that the model of detection counts is fitted to.
WITH calendar AS (
    SELECT *, DATE '2025-06-01' + unnest(range(1, 30))::INT AS day
    FROM (SELECT DISTINCT cell_x, cell_y FROM grid_corroboration_mart)
), day_before AS (
    SELECT cell_x, cell_y, day + 1 AS day, n_events AS n_before FROM grid_corroboration_mart
), year_before AS (
    SELECT floor(x * 32) AS cell_x, floor(y * 32) AS cell_y, count(*) AS n_fires
    FROM valid_fires
    WHERE day BETWEEN '2024-06-01' AND '2024-06-30'
    GROUP BY ALL
)
SELECT coalesce(n_detections, 0) AS n_detections, 1e0 AS intercept, ln(1 + coalesce(n_events, 0)) AS events_same_day,
       ln(1 + coalesce(n_before, 0)) AS events_day_before, ln(1 + coalesce(n_fires, 0)) AS fires_year_before
FROM calendar
LEFT JOIN grid_corroboration_mart USING (cell_x, cell_y, day)
LEFT JOIN day_before USING (cell_x, cell_y, day)
LEFT JOIN year_before USING (cell_x, cell_y)
