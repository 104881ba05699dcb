SELECT event_id_cnty, _ingested_at,
       coalesce(trim(event_id_cnty, ' '), '') = '' AS bad_id, day IS NULL AS bad_date,
       (y BETWEEN -90 AND 90 AND x BETWEEN -180 AND 180) IS NOT TRUE AS bad_point,
       (isfinite(fatalities_number) AND fatalities_number = abs(trunc(fatalities_number))) IS NOT TRUE AS bad_fatalities
FROM typed_events
WHERE bad_id OR bad_date OR bad_point OR bad_fatalities
