-- Every bronze detection with its instant, point and measures converted.
WITH numbers AS (
    SELECT *, try_cast(regexp_extract(COLUMNS('^(bright_ti4|frp)$'),
                                      '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS "\1_number",
           try_cast(regexp_extract(acq_date, '^\d{4}-\d\d-\d\d') AS DATE) AS written_date,
           coalesce(acq_time, 0) AS hhmm
    FROM bronze_detections
)
SELECT *, if(hhmm BETWEEN 0 AND 2359 AND hhmm % 100 < 60, written_date, NULL) AS day,
       to_timestamp(epoch(day) + hhmm // 100 * 3600e0 + hhmm % 100 * 60) AS acq_datetime,
       if(isfinite(longitude), longitude, NULL) AS x, if(isfinite(latitude), latitude, NULL) AS y,
       if(isfinite(bright_ti4_number), bright_ti4_number, NULL) AS brightness,
       if(isfinite(frp_number), frp_number, NULL) AS power
FROM numbers
