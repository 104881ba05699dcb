SELECT region_name, region_code, week_start,
       CASE WHEN a.n_events IS NULL THEN 'added' WHEN b.n_events IS NULL THEN 'removed' ELSE 'revised' END AS change,
       a.n_events AS old_n_events, b.n_events AS new_n_events,
       a.fatalities AS old_fatalities, b.fatalities AS new_fatalities
FROM events_by_region_week AS a
FULL JOIN (WITH bronze_events AS (SELECT * FROM enlarged_events) SELECT * FROM {{events_by_region_week}}) AS b
    USING (region_name, region_code, week_start)
WHERE (a.n_events, a.fatalities) IS DISTINCT FROM (b.n_events, b.fatalities)
