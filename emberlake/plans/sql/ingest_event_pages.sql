SELECT r ->> 'event_id_cnty' AS event_id_cnty, r ->> 'event_date' AS event_date, r ->> 'event_type' AS event_type,
       r ->> 'sub_event_type' AS sub_event_type, r ->> 'actor1' AS actor1, r ->> 'actor2' AS actor2,
       r ->> 'country' AS country, r ->> 'admin1' AS admin1, r ->> 'location' AS location,
       r ->> 'latitude' AS latitude, r ->> 'longitude' AS longitude, r ->> 'fatalities' AS fatalities,
       r ->> 'notes' AS notes,
       'event_feed' AS _source, fetched_at AS _ingested_at, make_timestamp(epoch_us(fetched_at))::DATE AS ingest_date
FROM (SELECT fetched_at, unnest(elements) AS r FROM page_elements)
WHERE json_type(r) = 'OBJECT'
