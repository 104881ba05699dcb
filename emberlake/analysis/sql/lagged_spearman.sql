WITH days AS (
    SELECT *, row_number() OVER (ORDER BY day) AS t FROM daily_totals WHERE day IS NOT NULL
), pairs AS (
    SELECT later.t - days.t AS g, days.events AS a, later.detections AS b
    FROM days JOIN days AS later ON abs(later.t - days.t) <= 3
), correlations AS (
    SELECT g, coalesce(n, 0) AS n, r FROM range(-3, 4) AS lags (g) LEFT JOIN {{rank_correlations}} USING (g)
)
SELECT g::INT AS lag_rows, n AS n_pairs, r AS rho, p_value FROM {{p_values}}
