SELECT region_name, events, detections, detections / events AS det_per_event, n_both / n_days AS corroboration_rate,
       row_number() OVER (ORDER BY detections / events DESC, region_name) AS sort_position
FROM region_totals
WHERE events >= 50
