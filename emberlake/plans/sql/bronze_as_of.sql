SELECT * FROM bronze_events WHERE _ingested_at <= TIMESTAMPTZ '2025-06-23 06:00:00+00'
