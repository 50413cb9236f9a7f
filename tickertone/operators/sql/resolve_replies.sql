-- The counting reply per ticker and article: latest call, then largest reply_id.
SELECT ticker, article_id, reply_id, model, requested_ts, attempt, http_status, response, error, latency_ms,
       count(*) OVER (PARTITION BY ticker, article_id) AS calls
FROM model_replies
QUALIFY row_number() OVER (PARTITION BY ticker, article_id ORDER BY requested_ts DESC, reply_id DESC) = 1
