WITH reports AS (
    SELECT DISTINCT event_id_cnty, day AS event_date, floor(32 * x)::INT AS cell_x, floor(32 * y)::INT AS cell_y
    FROM typed_events
    WHERE event_id_cnty IS NOT NULL AND abs(y) <= 90 AND abs(x) <= 180
), fires AS (
    SELECT DISTINCT floor(32 * x)::INT AS cell_x, floor(32 * y)::INT AS cell_y, day AS fire_day
    FROM typed_detections
    WHERE abs(y) <= 90 AND abs(x) <= 180
)
SELECT *, (fire_day - event_date)::INT AS lag_days
FROM reports JOIN fires USING (cell_x, cell_y)
WHERE lag_days BETWEEN 0 AND 2
