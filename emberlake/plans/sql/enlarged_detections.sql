SELECT * FROM bronze_detections UNION ALL BY NAME SELECT * FROM ingest_detection_chunks
