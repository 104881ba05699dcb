SELECT measure, count(v) AS n,
       CASE WHEN n < 3 THEN NULL WHEN min(v) = max(v) THEN 0 ELSE skewness(v) END AS sample_skewness
FROM mart_measures LEFT JOIN mart_values USING (measure)
GROUP BY measure
