WITH bronze_events AS (SELECT * FROM enlarged_events), bronze_detections AS (SELECT * FROM enlarged_detections)
SELECT * FROM {{corroboration_mart}}
