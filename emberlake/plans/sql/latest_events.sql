SELECT * FROM typed_events
QUALIFY row_number() OVER (
    PARTITION BY event_id_cnty
    ORDER BY _ingested_at DESC, event_date DESC, event_type DESC, sub_event_type DESC, actor1 DESC, actor2 DESC,
             country DESC, admin1 DESC, location DESC, latitude DESC, longitude DESC, fatalities DESC, notes DESC
) = 1
