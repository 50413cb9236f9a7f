-- Current articles naming each ticker of every watchlist.
WITH cur AS (
    SELECT * FROM feed_articles
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_ts DESC) = 1
),
mentions AS (
    SELECT DISTINCT article_id, nullif(upper(regexp_replace(sym, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS ticker
    FROM (SELECT article_id, unnest(tickers) AS sym FROM cur)
    WHERE nullif(upper(regexp_replace(sym, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') IS NOT NULL
),
lists AS (
    SELECT DISTINCT list_name, nullif(upper(regexp_replace(ticker, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS ticker FROM watch_entries WHERE nullif(upper(regexp_replace(ticker, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') IS NOT NULL
),
counts AS (SELECT ticker, count(*) AS articles FROM mentions GROUP BY ticker)
SELECT l.list_name, l.ticker, coalesce(c.articles, 0) AS articles
FROM lists l LEFT JOIN counts c USING (ticker)
