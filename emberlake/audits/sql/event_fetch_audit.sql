WITH RECURSIVE usable AS (
    SELECT fetch_id, page_no, len(elements) AS n, page_limit
    FROM page_elements
    WHERE elements IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id, page_no ORDER BY page_id DESC) = 1
), walk AS (
    SELECT DISTINCT fetch_id, 0::BIGINT AS n_pages, 0::BIGINT AS n_records, false AS complete FROM page_elements
    UNION ALL
    SELECT walk.fetch_id, n_pages + 1, n_records + n, n = 0 OR n < page_limit
    FROM walk JOIN usable ON usable.fetch_id = walk.fetch_id AND page_no = n_pages + 1
    WHERE NOT complete
), responses AS (
    SELECT fetch_id, count(*) AS n_responses, count(*) - count(elements) AS n_unusable FROM page_elements GROUP BY ALL
)
SELECT fetch_id, complete, if(complete, NULL, n_pages + 1)::INT AS resume_page,
       n_pages, n_records, n_responses, n_unusable
FROM walk JOIN responses USING (fetch_id)
QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY n_pages DESC) = 1
