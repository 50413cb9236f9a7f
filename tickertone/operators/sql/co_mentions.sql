-- Current articles naming each pair of distinct cleaned tickers.
WITH cur AS (
    SELECT * FROM feed_articles
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_ts DESC) = 1
),
mentions AS (
    SELECT DISTINCT article_id, nullif(upper(regexp_replace(sym, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS ticker
    FROM (SELECT article_id, unnest(tickers) AS sym FROM cur)
    WHERE nullif(upper(regexp_replace(sym, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') IS NOT NULL
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS articles
FROM mentions a JOIN mentions b ON a.article_id = b.article_id AND a.ticker < b.ticker
GROUP BY ALL
