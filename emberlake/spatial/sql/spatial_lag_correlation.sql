WITH RECURSIVE borders AS (
    SELECT DISTINCT a.feature_no AS here, b.feature_no AS there
    FROM boundary_edges AS a JOIN boundary_edges AS b USING (layer_name, x1, y1)
    WHERE layer_name = 'adm2'
), walks AS (
    SELECT here AS origin, here AS other, 0 AS steps FROM borders
    UNION
    SELECT origin, there, steps + 1 FROM walks JOIN borders ON here = other WHERE steps < 3
), distances AS (
    SELECT origin, other, min(steps) AS g, DATE '2025-06-01' + unnest(range(30))::INT AS day
    FROM walks
    GROUP BY origin, other
), pairs AS (
    SELECT g, origin, max(coalesce(own.n_events, 0)) AS a, sum(coalesce(far.n_detections, 0))::DOUBLE / count(*) AS b
    FROM distances AS d
    LEFT JOIN district_corroboration_mart AS own ON own.district_no = origin AND own.day = d.day
    LEFT JOIN district_corroboration_mart AS far ON far.district_no = other AND far.day = d.day
    GROUP BY g, origin, d.day
)
SELECT g::INT AS hops, count(DISTINCT origin) AS n_districts, count(origin) AS n_pairs, max(r) AS rho
FROM range(4) AS all_hops (g) LEFT JOIN pairs USING (g) LEFT JOIN {{rank_correlations}} USING (g)
GROUP BY ALL
