SELECT * FROM valid_events WHERE day BETWEEN '2025-06-01' AND '2025-06-30'
