WITH texts AS (
    SELECT try_cast(cells[list_position(header, 'latitude')] AS DOUBLE) AS latitude,
           try_cast(cells[list_position(header, 'longitude')] AS DOUBLE) AS longitude,
           nullif(cells[list_position(header, 'bright_ti4')], '') AS bright_ti4,
           nullif(cells[list_position(header, 'acq_date')], '') AS acq_date,
           try_cast(regexp_extract(cells[list_position(header, 'acq_time')], '^ *[+-]?\d+ *$') AS BIGINT) AS acq_time,
           nullif(cells[list_position(header, 'satellite')], '') AS satellite,
           nullif(cells[list_position(header, 'confidence')], '') AS confidence,
           nullif(cells[list_position(header, 'frp')], '') AS frp,
           nullif(cells[list_position(header, 'daynight')], '') AS daynight,
           sensor_source, 'fire_feed' AS _source, fetched_at AS _ingested_at,
           make_timestamp(epoch_us(fetched_at))::DATE AS ingest_date
    FROM chunk_lines
)
SELECT * REPLACE (if(isfinite(latitude), latitude, NULL) AS latitude,
                  if(isfinite(longitude), longitude, NULL) AS longitude)
FROM texts
