-- Each spot hands the lowest spot number that it knows on to those that it touches, until nothing changes.
WITH RECURSIVE spots AS MATERIALIZED (
    SELECT day, floor(x * 128)::INT AS cell_x, floor(y * 128)::INT AS cell_y, count(*) AS n, sum(power) AS power,
           row_number() OVER (ORDER BY day, cell_x, cell_y) AS spot
    FROM valid_fires
    GROUP BY day, cell_x, cell_y
), touching AS MATERIALIZED (
    SELECT a.spot, b.spot AS other
    FROM (SELECT spot, day + (step % 3 - 1)::INT AS day, cell_x + step // 3 % 3 - 1 AS cell_x,
                 cell_y + step // 9 - 1 AS cell_y
          FROM (SELECT *, unnest(range(27)) AS step FROM spots)) AS a
    JOIN spots AS b USING (day, cell_x, cell_y)
), labels(spot, complex) USING KEY (spot) AS (
    SELECT spot, spot FROM spots
    UNION ALL
    SELECT other, min(changed.complex)
    FROM labels AS changed JOIN touching USING (spot) JOIN recurring.labels AS held ON held.spot = other
    WHERE changed.complex < held.complex
    GROUP BY other
)
SELECT min(day) AS first_day, arg_min(cell_x, spot) AS cell_x, arg_min(cell_y, spot) AS cell_y, max(day) AS last_day,
       count(DISTINCT (cell_x, cell_y)) AS n_cells, sum(n)::BIGINT AS n_detections, coalesce(sum(power), 0) AS total_frp
FROM spots JOIN labels USING (spot)
GROUP BY complex
