WITH loads AS (
    SELECT 'bronze_events' AS table_name, _ingested_at, _source, count(*) AS n_rows FROM bronze_events GROUP BY ALL
    UNION ALL
    SELECT 'bronze_detections', _ingested_at, _source, count(*) FROM bronze_detections GROUP BY ALL
)
SELECT table_name, row_number() OVER w - 1 AS version, _ingested_at, _source,
       make_timestamp(epoch_us(_ingested_at))::DATE AS ingest_date, n_rows, (sum(n_rows) OVER w)::BIGINT AS total_rows
FROM loads
WINDOW w AS (PARTITION BY table_name ORDER BY _ingested_at, _source)
