WITH fighting AS (
    SELECT DISTINCT floor(x * 32) AS cell_x, floor(y * 32) AS cell_y, day FROM valid_events
), watched AS (
    SELECT *, unnest(range(-3, 4))::INT AS lag_days
    FROM fighting AS a
    ANTI JOIN fighting AS b ON a.cell_x = b.cell_x AND a.cell_y = b.cell_y AND a.day - b.day BETWEEN 1 AND 7
    WHERE day BETWEEN '2025-06-04' AND '2025-06-27'
), counts AS (
    SELECT lag_days, count(f.day) AS n
    FROM watched AS w
    LEFT JOIN valid_fires AS f ON floor(x * 32) = cell_x AND floor(y * 32) = cell_y AND f.day = w.day + lag_days
    GROUP BY cell_x, cell_y, w.day, lag_days
)
SELECT lag_days, count(*) AS n_flare_ups, count(*) FILTER (n > 0) AS n_burning,
       n_burning / n_flare_ups AS burning_share, avg(n) AS mean_detections
FROM counts
GROUP BY lag_days
