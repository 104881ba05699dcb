WITH pairs AS (
    SELECT 'spearman' AS g, n_events AS a, n_detections AS b FROM corroboration_mart
), correlations AS (
    SELECT 'pearson' AS g, count(*) AS n, nullif(corr(a, b), 'NaN'::DOUBLE) AS r FROM pairs
    UNION ALL
    SELECT 'spearman', coalesce(max(n), 0), max(r) FROM {{rank_correlations}}
)
SELECT g AS method, n, r AS coefficient, p_value FROM {{p_values}}
