WITH vectors AS (
    SELECT region_name, date_trunc('month', day)::DATE AS month_start,
           cos(radians(y)) * cos(radians(x)) AS a, cos(radians(y)) * sin(radians(x)) AS b, sin(radians(y)) AS c
    FROM located_events
    WHERE event_id_cnty IS NOT NULL AND day IS NOT NULL AND region_name IS NOT NULL
), centres AS (
    SELECT region_name, month_start, count(*) AS n_events,
           atan2(avg(c), sqrt(pow(avg(a), 2) + pow(avg(b), 2))) AS north, atan2(avg(b), avg(a)) AS east,
           6371 * sqrt(var_pop(a) + var_pop(b) + var_pop(c)) AS spread_km
    FROM vectors
    GROUP BY ALL
)
SELECT region_name, month_start, n_events, degrees(north) AS latitude, degrees(east) AS longitude, spread_km,
       2 * 6371 * asin(sqrt(pow(sin((north - lag(north) OVER months) / 2), 2)
           + cos(north) * cos(lag(north) OVER months) * pow(sin((east - lag(east) OVER months) / 2), 2))) AS shift_km
FROM centres
WINDOW months AS (PARTITION BY region_name ORDER BY month_start)
