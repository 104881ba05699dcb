SELECT grouping(region_name) = 0 AS by_region, grouping(month_start) = 0 AS by_month,
       grouping(event_type) = 0 AS by_type,
       region_name, month_start, event_type, count(event_id_cnty) AS n_events, sum(deaths)::BIGINT AS fatalities,
       list_unique(list(nullif(actor1, '')) || list(nullif(actor2, '')))::BIGINT AS n_actors
FROM (SELECT *, date_trunc('month', day)::DATE AS month_start FROM located_events)
WHERE region_name IS NOT NULL AND day IS NOT NULL
GROUP BY CUBE (region_name, month_start, event_type)
HAVING count(*) > 0
