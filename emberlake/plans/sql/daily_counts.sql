-- The measures and flags per place and day, from tables "reports" and "fires" that have a column "place".
WITH e AS (
    SELECT place, day, count(event_id_cnty) AS n, sum(deaths) AS deaths FROM reports GROUP BY ALL
), d AS (
    SELECT place, day, count(*) AS n, sum(power) AS power FROM fires GROUP BY ALL
)
SELECT place, day, coalesce(e.n, 0) AS n_events, coalesce(deaths, 0)::BIGINT AS fatalities,
       coalesce(d.n, 0) AS n_detections, coalesce(power, 0) AS total_frp,
       n_events > 0 AS has_events, n_detections > 0 AS has_detections, n_events > 0 AND n_detections > 0 AS corroborated
FROM e FULL JOIN d USING (place, day)
WHERE place IS NOT NULL AND day IS NOT NULL
