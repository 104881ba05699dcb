WITH instants AS (
    SELECT floor(32 * x)::INT AS cell_x, floor(32 * y)::INT AS cell_y, acq_datetime, count(*) AS n
    FROM valid_fires
    GROUP BY ALL
), pauses AS (
    SELECT *, epoch_us(acq_datetime) - lag(epoch_us(acq_datetime)) OVER w > 36 * 3600e6 AS after_pause
    FROM instants
    WINDOW w AS (PARTITION BY cell_x, cell_y ORDER BY acq_datetime)
)
SELECT cell_x, cell_y, min(acq_datetime) AS started_at, max(acq_datetime) AS last_seen_at,
       sum(n)::BIGINT AS n_detections
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY cell_x, cell_y ORDER BY acq_datetime) AS episode
    FROM pauses
)
GROUP BY cell_x, cell_y, episode
