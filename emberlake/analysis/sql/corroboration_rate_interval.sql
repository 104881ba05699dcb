WITH units AS (
    SELECT ['region-day', 'region', 'day'][grouping(region_name, day) + 1] AS unit,
           count(*) FILTER (corroborated) AS hits, count(*) AS days
    FROM corroboration_mart
    WHERE has_events
    GROUP BY GROUPING SETS ((region_name, day), (region_name), (day))
), rates AS (
    SELECT *, sum(hits) OVER (PARTITION BY unit) / sum(days) OVER (PARTITION BY unit) AS rate FROM units
)
SELECT unit, count(*) AS n_units, rate AS corroboration_rate,
       sqrt(sum(pow(hits - rate * days, 2)) * n_units / nullif(n_units - 1, 0)) / sum(days) AS standard_error,
       if(n_units > 1, greatest(rate - 1.96 * standard_error, 0), NULL) AS ci_low,
       if(n_units > 1, least(rate + 1.96 * standard_error, 1), NULL) AS ci_high
FROM rates
GROUP BY unit, rate
