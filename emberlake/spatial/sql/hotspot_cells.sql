WITH grid AS (
    SELECT unnest(['events', 'detections']) AS feed, (176 + i % 148)::INT AS cell_x, (352 + i // 148)::INT AS cell_y
    FROM range(10064) AS cells (i)
), counts AS (
    SELECT grid.*, count(x) AS n_points
    FROM grid LEFT JOIN window_points AS p ON p.feed = grid.feed AND cell_x = floor(8 * x) AND cell_y = floor(8 * y)
    GROUP BY ALL
), blocks AS (
    SELECT a.*, sum(b.n_points)::BIGINT AS local_points, count(*) AS w
    FROM counts AS a JOIN range(9) AS steps (i) ON true
    JOIN counts AS b ON b.feed = a.feed AND b.cell_x = a.cell_x + i % 3 - 1 AND b.cell_y = a.cell_y + i // 3 - 1
    GROUP BY ALL
)
SELECT * EXCLUDE (w),
       (local_points - w * avg(n_points) OVER f) / nullif(stddev_pop(n_points) OVER f, 0)
           / sqrt(w * (10064 - w) / 10063) AS z_score
FROM blocks
WINDOW f AS (PARTITION BY feed)
