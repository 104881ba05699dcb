WITH mondays AS (
    SELECT region_name, unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM events_by_region_week
    GROUP BY region_name
), filled AS (
    SELECT region_name, week_start, coalesce(sum(n_events), 0)::BIGINT AS n_events,
           coalesce(sum(fatalities), 0)::BIGINT AS fatalities
    FROM mondays LEFT JOIN events_by_region_week USING (region_name, week_start)
    GROUP BY ALL
)
SELECT *, n_events - lag(n_events) OVER w AS event_change, avg(n_events) OVER (w ROWS 3 PRECEDING) AS mean_events_4w,
       (sum(fatalities) OVER w)::BIGINT AS cumulative_fatalities
FROM filled
WINDOW w AS (PARTITION BY region_name ORDER BY week_start)
