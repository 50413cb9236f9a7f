-- Current articles naming a default-watchlist ticker.
WITH cur AS (
    SELECT * FROM feed_articles
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_ts DESC) = 1
),
mentions AS (
    SELECT DISTINCT article_id, nullif(upper(regexp_replace(sym, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS ticker
    FROM (SELECT article_id, unnest(tickers) AS sym FROM cur)
    WHERE nullif(upper(regexp_replace(sym, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') IS NOT NULL
),
watch AS (
    SELECT DISTINCT nullif(upper(regexp_replace(ticker, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS ticker
    FROM watch_entries
    WHERE list_name = 'default' AND nullif(upper(regexp_replace(ticker, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') IS NOT NULL
)
SELECT m.ticker, m.article_id FROM mentions m JOIN watch w USING (ticker)
