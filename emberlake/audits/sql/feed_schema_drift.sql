WITH records AS (
    SELECT 'events' AS feed, fetched_at, json_keys(r) AS fields,
           ['event_id_cnty', 'event_date', 'event_type', 'sub_event_type', 'actor1', 'actor2', 'country', 'admin1',
            'location', 'latitude', 'longitude', 'fatalities', 'notes'] AS expected
    FROM (SELECT fetched_at, unnest(elements) AS r FROM page_elements)
    WHERE json_type(r) = 'OBJECT'
    UNION ALL
    SELECT 'detections', fetched_at, header,
           ['latitude', 'longitude', 'bright_ti4', 'acq_date', 'acq_time', 'satellite', 'confidence', 'frp', 'daynight']
    FROM chunk_lines
), names AS (
    SELECT DISTINCT feed, fetched_at, unnest(fields || expected) AS field_name FROM records
)
SELECT feed, fetched_at, field_name, count(*) AS n_records,
       count(*) FILTER (list_contains(fields, field_name)) AS n_carrying,
       CASE WHEN NOT bool_or(list_contains(expected, field_name)) THEN 'unexpected'
            WHEN n_carrying = n_records THEN 'complete' WHEN n_carrying = 0 THEN 'absent' ELSE 'partial' END AS status
FROM records JOIN names USING (feed, fetched_at)
GROUP BY feed, fetched_at, field_name
