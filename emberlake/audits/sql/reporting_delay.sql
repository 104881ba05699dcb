WITH delays AS (
    SELECT day, first_seen - day AS delay
    FROM latest_events
    JOIN (SELECT event_id_cnty, min(ingest_date) AS first_seen FROM bronze_events GROUP BY ALL) USING (event_id_cnty)
    WHERE day IS NOT NULL
)
SELECT date_trunc('week', day)::DATE AS week_start, count(*) AS n_events, count(*) FILTER (delay > 7) AS n_late,
       quantile_cont(delay::DOUBLE, 0.5) AS median_days, quantile_cont(delay::DOUBLE, 0.9) AS p90_days,
       max(delay) AS max_days
FROM delays
GROUP BY ALL
