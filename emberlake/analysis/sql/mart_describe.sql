WITH numbers AS (
    SELECT 'corroboration_mart' AS table_name, measure AS column_name, v
    FROM mart_measures LEFT JOIN mart_values USING (measure)
    UNION ALL
    SELECT 'events_by_region_week', unnest(['iso_year', 'iso_week', 'week_start', 'n_events', 'fatalities']),
           unnest([iso_year, iso_week, week_start - DATE '1970-01-01', n_events, fatalities])
    FROM (SELECT 1) LEFT JOIN events_by_region_week ON true
)
SELECT table_name, column_name, count(v) AS n, avg(v) AS mean_value,
       stddev_samp(v) FILTER (column_name <> 'week_start') AS stddev_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM numbers
GROUP BY ALL
