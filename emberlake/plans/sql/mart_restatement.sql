WITH past_detections AS (
    SELECT * FROM bronze_detections WHERE _ingested_at <= TIMESTAMPTZ '2025-06-23 06:00:00+00'
), past AS (
    WITH bronze_events AS (SELECT * FROM bronze_as_of), bronze_detections AS (SELECT * FROM past_detections)
    SELECT * FROM {{corroboration_mart}}
)
SELECT region_name, day,
       CASE WHEN a.n_events IS NULL THEN 'added' WHEN b.n_events IS NULL THEN 'removed' ELSE 'revised' END AS change,
       a.n_events AS old_n_events, b.n_events AS new_n_events,
       a.fatalities AS old_fatalities, b.fatalities AS new_fatalities,
       a.n_detections AS old_n_detections, b.n_detections AS new_n_detections,
       a.corroborated AS old_corroborated, b.corroborated AS new_corroborated
FROM past AS a FULL JOIN corroboration_mart AS b USING (region_name, day)
WHERE (a.n_events, a.fatalities, a.n_detections) IS DISTINCT FROM (b.n_events, b.fatalities, b.n_detections)
