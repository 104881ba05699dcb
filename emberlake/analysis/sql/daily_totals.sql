SELECT day, coalesce(sum(n_events), 0)::BIGINT AS events, coalesce(sum(n_detections), 0)::BIGINT AS detections,
       count(DISTINCT day) AS n_days
FROM corroboration_mart
GROUP BY ROLLUP (day)
