WITH folded AS (
    SELECT if(region_name = 'Velmora', 'Velmora Oblast', region_name) AS name, day,
           sum(n_events)::BIGINT AS n_events, sum(fatalities)::BIGINT AS fatalities,
           sum(n_detections)::BIGINT AS n_detections, sum(total_frp) AS total_frp
    FROM corroboration_mart
    GROUP BY ALL
)
SELECT name AS region_name, * EXCLUDE (name), n_events > 0 AS has_events, n_detections > 0 AS has_detections,
       n_events > 0 AND n_detections > 0 AS corroborated, row_number() OVER (ORDER BY name, day) AS sort_position
FROM folded
