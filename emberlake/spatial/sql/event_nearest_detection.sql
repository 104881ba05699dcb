SELECT event_id_cnty, day AS event_date, min(km) AS nearest_km, min(lag)::INT AS first_lag_days,
       count(km) > 0 AS corroborated
FROM window_events
LEFT JOIN (SELECT * FROM event_fire_distances WHERE km <= 5 AND lag BETWEEN 0 AND 2) USING (x, y, day)
GROUP BY ALL
