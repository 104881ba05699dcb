SELECT (SELECT count(*) FROM events_by_region_week) AS weekly_rows, count(*) AS mart_rows,
       count(*) FILTER (has_events) AS event_days, count(*) FILTER (corroborated) AS corroborated_days,
       avg(corroborated::INT) FILTER (has_events) AS corroboration_rate
FROM corroboration_mart
