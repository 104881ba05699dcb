SELECT * EXCLUDE (n_both), round_even(100 * n_both / n_days, 0) / 100 AS corroboration_rate,
       round_even(100 * detections / nullif(events, 0), 0) / 100 AS det_per_event,
       row_number() OVER (ORDER BY events DESC, region_name) AS sort_position
FROM region_totals
