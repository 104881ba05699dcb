-- The four measures of the corroboration mart, one value per row.
SELECT region_name, day, unnest(['n_events', 'fatalities', 'n_detections', 'total_frp']) AS measure,
       unnest([n_events, fatalities, n_detections, total_frp]) AS v
FROM corroboration_mart
