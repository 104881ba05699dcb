WITH grains AS (
    SELECT [cells, unnest([1, 5, 30])] AS g FROM (SELECT unnest([1, 8, 32, 128]) AS cells)
), pairs AS (
    SELECT g, count(*) FILTER (feed = 'events') AS a, count(*) FILTER (feed = 'detections') AS b
    FROM window_points JOIN grains ON true
    GROUP BY g, floor(x * g[1]), floor(y * g[1]), (day - DATE '2025-06-01') // g[2]
)
SELECT g[1] AS cells_per_degree, g[2] AS period_days, count(a) AS n_units, count(*) FILTER (a > 0) AS event_units,
       count(*) FILTER (a > 0 AND b > 0) AS corroborated_units, avg((b > 0)::INT) FILTER (a > 0) AS corroboration_rate,
       max(r) AS rho
FROM grains LEFT JOIN pairs USING (g) LEFT JOIN {{rank_correlations}} USING (g)
GROUP BY ALL
