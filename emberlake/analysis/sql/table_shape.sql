WITH counts AS (
    SELECT 'silver_events' AS table_name,
           {'kind': typeof(first(COLUMNS(*))), 'n': count(*), 'filled': count(COLUMNS(*))} AS "\0"
    FROM silver_events
    UNION ALL BY NAME
    SELECT 'silver_detections' AS table_name,
           {'kind': typeof(first(COLUMNS(*))), 'n': count(*), 'filled': count(COLUMNS(*))} AS "\0"
    FROM silver_detections
    UNION ALL BY NAME
    SELECT 'events_by_region_week' AS table_name,
           {'kind': typeof(first(COLUMNS(*))), 'n': count(*), 'filled': count(COLUMNS(*))} AS "\0"
    FROM events_by_region_week
    UNION ALL BY NAME
    SELECT 'corroboration_mart' AS table_name,
           {'kind': typeof(first(COLUMNS(*))), 'n': count(*), 'filled': count(COLUMNS(*))} AS "\0"
    FROM corroboration_mart
)
SELECT table_name, column_name, replace(lower(split_part(c.kind, ' ', 1)), 'varchar', 'string') AS data_type,
       (count(*) OVER (PARTITION BY table_name))::INT AS n_columns,
       c.n AS n_rows, c.filled AS n_non_null, c.n - c.filled AS n_null
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE c)
