WITH steady AS (
    SELECT region_name, day, count(*) AS n
    FROM located_detections SEMI JOIN persistent_heat_sources ON cell_x = floor(x * 128) AND cell_y = floor(y * 128)
    GROUP BY ALL
)
SELECT region_name, sum(m.n_detections)::BIGINT AS n_detections, coalesce(sum(n), 0)::BIGINT AS n_left_out,
       count(*) FILTER (has_events) AS event_days, count(*) FILTER (corroborated) AS corroborated_days,
       count(*) FILTER (has_events AND m.n_detections > coalesce(n, 0)) AS remaining_days,
       corroborated_days / nullif(event_days, 0) AS rate_all, remaining_days / nullif(event_days, 0) AS rate_remaining
FROM corroboration_mart AS m LEFT JOIN steady USING (region_name, day)
WHERE day BETWEEN '2025-06-01' AND '2025-06-30'
GROUP BY region_name
