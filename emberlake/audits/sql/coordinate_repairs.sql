WITH lost AS (
    SELECT event_id_cnty, admin1,
           try_cast(regexp_extract(replace(COLUMNS('^(latitude|longitude)$'), ',', '.'),
                                   '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE) AS "\1"
    FROM located_events
    WHERE event_id_cnty IS NOT NULL AND region_name IS NULL
), places AS (
    SELECT *, 'adm1' AS layer_name, 'decimal comma' AS repair, longitude AS x, latitude AS y FROM lost
    UNION ALL
    SELECT *, 'adm1', 'swapped', latitude, longitude FROM lost
)
SELECT event_id_cnty, repair, y AS latitude, x AS longitude, region_name,
       coalesce(nullif(lower(trim(admin1, ' ')), '') = lower(replace(region_name, ' Oblast', '')),
                false) AS label_agrees
FROM places JOIN {{containing_features}} USING (x, y)
WHERE region_name IS NOT NULL
