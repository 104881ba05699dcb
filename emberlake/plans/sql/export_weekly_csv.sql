WITH folded AS (
    SELECT if(w.region_name = 'Velmora', 'Velmora Oblast', w.region_name) AS name, iso_year, iso_week, week_start,
           first(region_code ORDER BY w.region_name, region_code) AS region_code,
           sum(n_events)::BIGINT AS n_events, sum(fatalities)::BIGINT AS fatalities
    FROM events_by_region_week AS w
    GROUP BY ALL
)
SELECT name AS region_name, * EXCLUDE (name), row_number() OVER (ORDER BY name, week_start) AS sort_position FROM folded
