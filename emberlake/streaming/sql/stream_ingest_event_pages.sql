SELECT * FROM ingest_event_pages
