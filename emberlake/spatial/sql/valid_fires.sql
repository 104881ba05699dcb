-- The latest detections that have an instant and a valid point.
SELECT * FROM latest_detections WHERE day IS NOT NULL AND abs(y) <= 90 AND abs(x) <= 180
