SELECT region_name, sum(n_events)::BIGINT AS events, sum(n_detections)::BIGINT AS detections,
       sum(fatalities)::BIGINT AS fatalities, count(DISTINCT day) AS n_days, count(*) FILTER (corroborated) AS n_both
FROM corroboration_mart
GROUP BY ALL
