-- The row that counts for each id and load, with its values as a list and those of the id's load before.
WITH picked AS (
    SELECT *, [event_date, event_type, sub_event_type, actor1, actor2, country, admin1, location,
               latitude, longitude, fatalities, notes] AS content
    FROM bronze_events
    QUALIFY row_number() OVER (
        PARTITION BY event_id_cnty, _ingested_at
        ORDER BY event_date DESC, event_type DESC, sub_event_type DESC, actor1 DESC, actor2 DESC, country DESC,
                 admin1 DESC, location DESC, latitude DESC, longitude DESC, fatalities DESC, notes DESC
    ) = 1
)
SELECT *, lag(content) OVER (PARTITION BY event_id_cnty ORDER BY _ingested_at) AS earlier FROM picked
