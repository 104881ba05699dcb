WITH numbered AS (
    SELECT *, count(*) FILTER (content IS DISTINCT FROM earlier)
                  OVER (PARTITION BY event_id_cnty ORDER BY _ingested_at) AS number
    FROM events_per_load
    WHERE event_id_cnty IS NOT NULL
), versions AS (
    SELECT *, count(*) OVER (PARTITION BY event_id_cnty, number) AS n_loads
    FROM numbered
    QUALIFY _ingested_at = min(_ingested_at) OVER (PARTITION BY event_id_cnty, number)
)
SELECT event_id_cnty, number::INT AS version_no, _ingested_at AS valid_from,
       lead(_ingested_at) OVER (PARTITION BY event_id_cnty ORDER BY number) AS valid_to, n_loads,
       coalesce(array_to_string(list_filter(
           ['event_date', 'event_type', 'sub_event_type', 'actor1', 'actor2', 'country', 'admin1', 'location',
            'latitude', 'longitude', 'fatalities', 'notes'],
           lambda name, i: number > 1 AND content[i] IS DISTINCT FROM earlier[i]), ','), '') AS changed_columns,
       event_date, event_type, latitude, longitude, fatalities
FROM versions
