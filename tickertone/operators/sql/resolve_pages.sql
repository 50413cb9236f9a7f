-- One page per repeated news request: latest fetch, then largest page_id.
SELECT ticker, gte, lte, req_limit, page_id, fetched_ts, http_status, body, error,
       count(*) OVER (PARTITION BY ticker, gte, lte, req_limit) AS fetches
FROM news_pages
QUALIFY row_number() OVER (PARTITION BY ticker, gte, lte, req_limit ORDER BY fetched_ts DESC, page_id DESC) = 1
