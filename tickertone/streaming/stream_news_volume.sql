-- Deliveries and distinct articles per cleaned ticker and UTC hour of arrival.
WITH mentions AS (
    SELECT DISTINCT article_id, received_ts,
           to_timestamp((epoch_us(received_ts) // 3600000000) * 3600) AS window_start,
           nullif(upper(regexp_replace(sym, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS ticker
    FROM (SELECT article_id, received_ts, unnest(tickers) AS sym FROM feed_articles)
)
SELECT ticker, window_start, count(*) AS deliveries, count(DISTINCT article_id) AS articles
FROM mentions
WHERE ticker IS NOT NULL
GROUP BY ALL
