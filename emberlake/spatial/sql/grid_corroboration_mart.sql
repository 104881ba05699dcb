WITH reports AS (
    SELECT *, [floor(32 * x), floor(32 * y)] AS place FROM latest_events WHERE abs(y) <= 90 AND abs(x) <= 180
), fires AS (
    SELECT *, [floor(32 * x), floor(32 * y)] AS place FROM valid_fires
)
SELECT place[1]::INT AS cell_x, place[2]::INT AS cell_y, * EXCLUDE (place)
FROM {{daily_counts}}
WHERE day BETWEEN '2025-06-01' AND '2025-06-30'
