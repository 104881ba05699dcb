-- Each region of the mart on each day of June 2024 and June 2025, with zeros where the mart has no row.
SELECT region_name, day, coalesce(n_events, 0) AS n_events, coalesce(n_detections, 0) AS n_detections
FROM (
    SELECT region_name, unnest(list_transform(range(60), lambda i: make_date(2024 + i // 30, 6, 1 + i % 30))) AS day
    FROM region_totals
) LEFT JOIN corroboration_mart USING (region_name, day)
