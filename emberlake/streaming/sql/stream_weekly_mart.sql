SELECT * FROM events_by_region_week
