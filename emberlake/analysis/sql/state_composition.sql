SELECT *, round_even(1000 * n_rows / sum(n_rows) OVER (), 0) / 1000 AS share
FROM (
    SELECT ['neither', 'detection only', 'event only', 'both'][1 + 2 * has_events::INT + has_detections::INT] AS state,
           count(*) AS n_rows
    FROM corroboration_mart
    GROUP BY ALL
)
