-- The region-weeks of the backtest, with their own count and that of the week before.
WITH calendar AS (
    SELECT region_name, DATE '2025-01-06' + 7 * unnest(range(28))::INT AS monday
    FROM (SELECT DISTINCT region_name FROM events_by_region_week WHERE week_start < '2025-01-06')
)
SELECT region_name, monday AS week_start,
       coalesce(sum(n_events) FILTER (w.week_start = monday), 0)::BIGINT AS actual_events,
       coalesce(sum(n_events) FILTER (w.week_start = monday - 7), 0)::BIGINT AS naive_events
FROM calendar JOIN events_by_region_week AS w USING (region_name)
GROUP BY region_name, monday
