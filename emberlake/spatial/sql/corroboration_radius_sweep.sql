WITH searches AS (
    SELECT *, unnest([1, 2, 5, 10]) AS radius_km
    FROM (SELECT event_type, x, y, day, unnest(range(-3, 4)) AS lag FROM window_events)
)
SELECT event_type, radius_km, lag::INT AS lag_days, count(*) AS n_events,
       count(*) FILTER (km <= radius_km) AS n_matched,
       count(*) FILTER (km <= radius_km) / count(*) AS match_rate
FROM searches
LEFT JOIN (SELECT x, y, day, lag, min(km) AS km FROM event_fire_distances GROUP BY ALL) USING (x, y, day, lag)
GROUP BY ALL
