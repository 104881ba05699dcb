SELECT event_id_cnty, day AS event_date, event_type, sub_event_type, actor1, actor2, admin1, location,
       y AS latitude, x AS longitude, deaths AS fatalities, notes, region_name, region_code
FROM located_events
