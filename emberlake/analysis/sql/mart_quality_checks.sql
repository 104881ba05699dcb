SELECT 'corroboration_mart' AS table_name, count(*) AS n_rows, min(day) AS first_date, max(day) AS last_date,
       (SELECT count(*) FROM mart_values WHERE v < 0) AS n_negative, count(DISTINCT region_name) AS n_regions
FROM corroboration_mart
UNION ALL
SELECT 'events_by_region_week', count(*), min(week_start), max(week_start),
       count(*) FILTER (n_events < 0) + count(*) FILTER (fatalities < 0), count(DISTINCT region_name)
FROM events_by_region_week
