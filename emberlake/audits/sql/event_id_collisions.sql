SELECT upper(trim(event_id_cnty, ' ')) AS canonical_id, event_id_cnty, count(*) AS n_rows,
       max(_ingested_at) AS last_loaded_at, count(*) OVER (PARTITION BY canonical_id) AS n_spellings
FROM bronze_events
WHERE canonical_id <> ''
GROUP BY event_id_cnty
QUALIFY n_spellings > 1
