-- For each row of a table "places" (layer_name, x, y): the first feature that holds it, by casting a ray to the east.
WITH edges AS (
    SELECT *, unnest(generate_series(floor(least(y1, y2) * 50)::INT, floor(greatest(y1, y2) * 50)::INT)) AS band
    FROM boundary_edges
), tests AS (
    SELECT layer_name, x, y, feature_no, region_name, region_code, polygon_no,
           count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1 AS inside,
           bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                   AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_border
    FROM (SELECT DISTINCT layer_name, x, y, floor(y * 50) AS band FROM places) JOIN edges USING (layer_name, band)
    GROUP BY ALL
)
SELECT x, y, feature_no, region_name, region_code
FROM tests
WHERE inside OR on_border
QUALIFY row_number() OVER (PARTITION BY layer_name, x, y ORDER BY feature_no) = 1
