WITH towns AS (
    SELECT admin1, location, y AS town_latitude, x AS town_longitude
    FROM located_events
    WHERE event_id_cnty IS NOT NULL AND location <> ''
      AND lower(trim(admin1)) = lower(replace(region_name, ' Oblast', ''))
    GROUP BY admin1, location, y, x
    HAVING count(*) >= 3
    QUALIFY row_number() OVER (
        PARTITION BY admin1, location, floor(32 * x), floor(32 * y) ORDER BY count(*) DESC, y DESC, x DESC
    ) = 1
)
SELECT event_id_cnty, admin1, location, y AS latitude, x AS longitude, town_latitude, town_longitude,
       2 * 6371 * asin(sqrt(pow(sin(radians(town_latitude - y) / 2), 2)
           + cos(radians(y)) * cos(radians(town_latitude)) * pow(sin(radians(town_longitude - x) / 2), 2))
       ) AS distance_km
FROM valid_events JOIN towns USING (admin1, location)
QUALIFY row_number() OVER (PARTITION BY event_id_cnty ORDER BY distance_km, town_latitude, town_longitude) = 1
    AND distance_km > 25
