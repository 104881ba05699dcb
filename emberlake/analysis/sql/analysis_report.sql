SELECT mart_rows, weekly_rows, n_days, events AS total_events, detections AS total_detections, corroboration_rate,
       (SELECT coefficient FROM event_detection_correlation WHERE method = 'pearson') AS pearson_r,
       (SELECT coefficient FROM event_detection_correlation WHERE method = 'spearman') AS spearman_rho,
       (SELECT first(lag_rows ORDER BY round(rho, 12) DESC, lag_rows)
        FROM lagged_spearman WHERE rho IS NOT NULL) AS peak_lag,
       (SELECT region_name FROM confound_ranking WHERE sort_position = 1) AS top_confound_region
FROM gold_layer_build JOIN daily_totals ON day IS NULL
