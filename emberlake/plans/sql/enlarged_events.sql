SELECT * FROM bronze_events UNION ALL BY NAME SELECT * FROM ingest_event_pages
