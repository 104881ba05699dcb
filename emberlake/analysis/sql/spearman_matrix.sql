WITH pairs AS (
    SELECT [one.measure, other.measure] AS g, round(one.v, 4) AS a, round(other.v, 4) AS b
    FROM mart_values AS one JOIN mart_values AS other USING (region_name, day)
)
SELECT one.measure AS measure_a, other.measure AS measure_b, coalesce(n, 0) AS n, r AS rho
FROM mart_measures AS one JOIN mart_measures AS other ON true
LEFT JOIN {{rank_correlations}} ON g = [one.measure, other.measure]
