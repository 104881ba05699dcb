-- The features by which cells are grouped into regimes.
SELECT floor(x * 128)::INT AS cell_x, floor(y * 128)::INT AS cell_y, ln(count(DISTINCT day)) AS log_days,
       count(*) FILTER (daynight = 'N') / count(*) AS night_share, avg(ln(power)) AS mean_log_frp
FROM valid_fires
WHERE power > 0
GROUP BY cell_x, cell_y
