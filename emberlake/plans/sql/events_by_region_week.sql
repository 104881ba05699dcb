SELECT region_name, region_code, isoyear(day) AS iso_year, week(day) AS iso_week,
       date_trunc('week', day)::DATE AS week_start, count(event_id_cnty) AS n_events, sum(deaths)::BIGINT AS fatalities
FROM located_events
WHERE region_name IS NOT NULL AND region_code IS NOT NULL AND day IS NOT NULL
GROUP BY ALL
