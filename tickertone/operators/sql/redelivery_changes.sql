-- Fields changed between an article's earliest and latest delivery.
WITH d AS (
    SELECT DISTINCT ON (article_id, received_ts) article_id, received_ts, title, description, tickers, publisher
    FROM feed_articles
),
ends AS (
    SELECT article_id, count(*) AS deliveries,
           arg_min(struct_pack(title, description, tickers, publisher), received_ts) AS f,
           arg_max(struct_pack(title, description, tickers, publisher), received_ts) AS l
    FROM d GROUP BY article_id HAVING count(*) >= 2
)
SELECT article_id, deliveries,
       f.title IS DISTINCT FROM l.title AS title_changed,
       f.description IS DISTINCT FROM l.description AS description_changed,
       f.tickers IS DISTINCT FROM l.tickers AS tickers_changed,
       f.publisher IS DISTINCT FROM l.publisher AS publisher_changed
FROM ends
