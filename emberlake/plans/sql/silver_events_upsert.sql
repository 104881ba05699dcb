WITH held AS (SELECT event_id_cnty AS id, max(_ingested_at) AS since FROM bronze_events GROUP BY ALL)
SELECT event_id_cnty, day AS event_date, event_type, sub_event_type, actor1, actor2, admin1, location,
       y AS latitude, x AS longitude, deaths AS fatalities, notes, region_name, region_code, _ingested_at,
       CASE WHEN since IS NULL THEN 'inserted' WHEN _ingested_at > since THEN 'updated' ELSE 'kept' END AS outcome
FROM (WITH bronze_events AS (SELECT * FROM enlarged_events) SELECT * FROM {{located_events}})
LEFT JOIN held ON id IS NOT DISTINCT FROM event_id_cnty
