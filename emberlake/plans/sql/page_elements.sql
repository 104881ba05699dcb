-- Each page with the elements of its data array, or null if it has none.
SELECT * EXCLUDE (payload),
       CASE WHEN json_valid(payload) THEN
           CASE WHEN json_type(payload, '$.data') = 'ARRAY' THEN json_extract(payload, '$.data[*]') END
       END AS elements
FROM event_pages
