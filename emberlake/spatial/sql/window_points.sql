SELECT 'events' AS feed, x, y, day FROM window_events
UNION ALL
SELECT 'detections', x, y, day FROM valid_fires WHERE day BETWEEN '2025-06-01' AND '2025-06-30'
