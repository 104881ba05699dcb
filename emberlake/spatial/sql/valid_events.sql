-- The latest reports that have an id and a valid point.
SELECT * FROM latest_events WHERE event_id_cnty IS NOT NULL AND abs(y) <= 90 AND abs(x) <= 180
