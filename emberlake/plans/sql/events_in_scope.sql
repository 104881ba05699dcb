SELECT * FROM bronze_events
WHERE country = 'Korvenia' AND try_cast(regexp_extract(event_date, '^\d{4}-\d\d-\d\d$') AS DATE) >= '2022-02-24'
