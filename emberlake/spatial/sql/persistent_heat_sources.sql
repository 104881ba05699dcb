SELECT floor(x * 128)::INT AS cell_x, floor(y * 128)::INT AS cell_y, count(DISTINCT day) AS n_days,
       min(day) AS first_day, max(day) AS last_day, count(*) AS n_detections,
       count(*) FILTER (daynight = 'N') / count(*) AS night_share, avg(power) AS mean_frp
FROM valid_fires
GROUP BY cell_x, cell_y
HAVING n_days >= 10
