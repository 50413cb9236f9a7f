-- Every default-watchlist ticker with its selected-article count and the no-news result.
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
),
win AS (
    SELECT c.*, CASE WHEN regexp_full_match(coalesce(c.published_utc, ''), '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00))?') THEN TRY_CAST(CASE WHEN length(c.published_utc) = 10 THEN c.published_utc || 'T00:00:00+00:00' ELSE regexp_replace(c.published_utc, 'Z$', '+00:00') END AS TIMESTAMPTZ) END AS published_ts FROM cur c
),
ranked AS (
    SELECT m.ticker, w.*,
           row_number() OVER (PARTITION BY m.ticker ORDER BY w.published_ts DESC, w.article_id) AS position
    FROM win w JOIN mentions m USING (article_id) JOIN watch USING (ticker)
    WHERE w.published_ts >= TIMESTAMPTZ '2026-03-22 00:00:00+00' AND w.published_ts < TIMESTAMPTZ '2026-03-30 00:00:00+00'
),
selected AS (
    SELECT ticker, article_id, CAST(position AS INTEGER) AS position, published_ts, published_utc, title, description,
           coalesce(author, 'Unknown') AS author, coalesce(publisher.name, 'Unknown') AS source, article_url
    FROM ranked
    WHERE position <= 20 AND coalesce(title, '') <> '' AND coalesce(description, '') <> ''
),
counts AS (SELECT ticker, count(*) AS n FROM selected GROUP BY ticker)
SELECT w.ticker, coalesce(c.n, 0) AS news_count,
       CASE WHEN c.n IS NULL THEN CAST(50.0 AS DOUBLE) END AS final_score,
       CASE WHEN c.n IS NULL THEN 'neutral' END AS sentiment,
       CASE WHEN c.n IS NULL THEN 'No news found' END AS message
FROM watch w LEFT JOIN counts c USING (ticker)
