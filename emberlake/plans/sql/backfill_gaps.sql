WITH sizes AS (SELECT chunk_id, count(*) AS n FROM chunk_lines GROUP BY ALL)
SELECT request_id, chunk_start, n_days, count(chunk_id) AS n_responses, coalesce(sum(n), 0)::BIGINT AS n_records,
       max(fetched_at) AS last_fetched_at,
       CASE WHEN n_responses = 0 THEN 'missing' WHEN n_records = 0 THEN 'empty' ELSE 'landed' END AS status
FROM backfill_chunk_plan LEFT JOIN detection_chunks USING (request_id, chunk_start) LEFT JOIN sizes USING (chunk_id)
GROUP BY request_id, chunk_start, n_days
