SELECT event_id_cnty, location, region_name, day AS event_date,
       count(*) OVER recent AS prior_events, coalesce(sum(deaths) OVER recent, 0)::BIGINT AS prior_fatalities,
       (day - max(day) OVER ever)::INT AS days_since_previous
FROM located_events
WHERE event_id_cnty IS NOT NULL AND day IS NOT NULL AND location <> ''
WINDOW recent AS (PARTITION BY location, region_name ORDER BY day
                  RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING),
       ever AS (PARTITION BY location, region_name ORDER BY day
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
