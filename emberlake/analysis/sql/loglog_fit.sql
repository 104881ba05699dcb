SELECT count(*) AS n, (SELECT count(*) FROM corroboration_mart) - count(*) AS n_excluded,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM (SELECT ln(n_events) AS x, ln(n_detections) AS y FROM corroboration_mart WHERE n_events > 0 AND n_detections > 0)
