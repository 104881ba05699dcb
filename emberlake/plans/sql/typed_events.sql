-- Every bronze event with its date, point and deaths converted.
WITH numbers AS (
    SELECT *, try_cast(regexp_extract(COLUMNS('^(latitude|longitude|fatalities)$'),
                                      '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS "\1_number"
    FROM bronze_events
)
SELECT *, try_cast(regexp_extract(event_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS day,
       if(isfinite(longitude_number), longitude_number, NULL) AS x,
       if(isfinite(latitude_number), latitude_number, NULL) AS y,
       coalesce(try_cast(trunc(fatalities_number) AS BIGINT), 0) AS deaths
FROM numbers
