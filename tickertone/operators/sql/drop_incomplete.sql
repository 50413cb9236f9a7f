-- Normalized articles with a title and a description.
WITH cur AS (
    SELECT * FROM feed_articles
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_ts DESC) = 1
),
mentions AS (
    SELECT DISTINCT article_id, nullif(upper(regexp_replace(sym, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS ticker
    FROM (SELECT article_id, unnest(tickers) AS sym FROM cur)
    WHERE nullif(upper(regexp_replace(sym, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') IS NOT NULL
),
norm AS (
    SELECT m.ticker, c.article_id,
           coalesce(c.title, '') AS title,
           coalesce(c.description, '') AS description,
           coalesce(c.author, 'Unknown') AS author,
           coalesce(c.published_utc, '') AS published_utc,
           coalesce(c.article_url, '') AS article_url,
           coalesce(c.publisher.name, 'Unknown') AS source
    FROM cur c JOIN mentions m USING (article_id)
)
SELECT ticker, article_id FROM norm WHERE title <> '' AND description <> ''
