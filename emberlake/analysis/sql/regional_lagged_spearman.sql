WITH pairs AS (
    SELECT {'name': region_name, 'lag': later.day - days.day} AS g, days.n_events AS a, later.n_detections AS b
    FROM region_calendar AS days JOIN region_calendar AS later USING (region_name)
    WHERE year(days.day) = 2025 AND abs(later.day - days.day) <= 3
), correlations AS (
    SELECT * FROM {{rank_correlations}}
)
SELECT g.name AS region_name, g.lag::INT AS lag_days, n AS n_pairs, r AS rho, p_value FROM {{p_values}}
