-- DuckDB's lower() lacks the Unicode rule that keeps the dot of a capital İ.
WITH pairs AS (
    SELECT region_name, nullif(lower(replace(trim(admin1, ' '), 'İ', 'i' || chr(775))), '') AS reported_label,
           count(*) AS n_rows
    FROM located_events
    GROUP BY ALL
)
SELECT *, CASE WHEN region_name IS NULL THEN 'no region'
               WHEN reported_label IS NULL THEN 'no label'
               WHEN reported_label = lower(replace(region_name, ' Oblast', '')) THEN 'agrees'
               ELSE 'differs' END AS verdict
FROM pairs
