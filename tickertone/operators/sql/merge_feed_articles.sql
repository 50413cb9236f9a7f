-- Current-articles table: latest delivery per article with first arrival and distinct deliveries.
WITH stats AS (
    SELECT article_id, min(received_ts) AS first_received_ts, count(DISTINCT received_ts) AS delivery_count
    FROM feed_articles GROUP BY article_id
),
latest AS (
    SELECT * FROM feed_articles
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_ts DESC) = 1
)
SELECT l.article_id, l.published_utc, l.title, l.description, l.author, l.article_url, l.publisher, l.tickers,
       l.keywords, l.received_ts, s.first_received_ts, s.delivery_count
FROM latest l JOIN stats s USING (article_id)
