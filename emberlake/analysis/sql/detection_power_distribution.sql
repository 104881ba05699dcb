WITH pairs AS (SELECT [sensor_source, daynight] AS g, power AS a, brightness AS b FROM latest_detections)
SELECT sensor_source, daynight, count(*) AS n_rows, count(power) AS n_frp, avg(power) AS mean_frp,
       quantile_cont(power, 0.25) AS q25_frp, quantile_cont(power, 0.5) AS q50_frp,
       quantile_cont(power, 0.75) AS q75_frp,
       max(power) AS max_frp, max(r) AS brightness_rho
FROM latest_detections LEFT JOIN {{rank_correlations}} ON g IS NOT DISTINCT FROM [sensor_source, daynight]
GROUP BY ALL
