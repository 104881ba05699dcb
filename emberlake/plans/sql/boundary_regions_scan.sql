WITH rings AS (
    SELECT layer_name, feature_no, region_name, region_code, geometry_type, polygon_no, ring_no,
           count(*) + 1 AS n, min(x1) AS w, min(y1) AS s, max(x1) AS e, max(y1) AS top,
           abs(fsum((x1 + x2) * (y2 - y1))) / 2 AS area
    FROM boundary_edges
    GROUP BY ALL
)
SELECT layer_name, feature_no, region_name, region_code, geometry_type,
       max(polygon_no)::INT AS n_polygons, (count(*) FILTER (ring_no > 1))::INT AS n_holes, sum(n)::INT AS n_positions,
       min(w) AS west, min(s) AS south, max(e) AS east, max(top) AS north,
       sum(if(ring_no = 1, area, -area)) AS area_sq_deg
FROM rings
GROUP BY ALL
