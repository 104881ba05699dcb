SELECT request_id, (skipped // chunk_days)::INT AS chunk_no, sensor_source, start_date + skipped::INT AS chunk_start,
       start_date + least(skipped + chunk_days, total_days)::INT - 1 AS chunk_end,
       least(chunk_days, total_days - skipped)::INT AS n_days
FROM (
    SELECT *, unnest(range(0, total_days, chunk_days)) AS skipped
    FROM backfill_requests
    WHERE start_date IS NOT NULL AND total_days >= 1 AND chunk_days >= 1
)
