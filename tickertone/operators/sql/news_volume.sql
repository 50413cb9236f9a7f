-- Distinct current articles per cleaned ticker and UTC publication day.
WITH cur AS (
    SELECT * FROM feed_articles
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_ts DESC) = 1
),
mentions AS (
    SELECT DISTINCT article_id, nullif(upper(regexp_replace(sym, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS ticker
    FROM (SELECT article_id, unnest(tickers) AS sym FROM cur)
    WHERE nullif(upper(regexp_replace(sym, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') IS NOT NULL
),
dated AS (
    SELECT m.ticker, c.article_id, CAST(timezone('UTC', CASE WHEN regexp_full_match(coalesce(c.published_utc, ''), '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00))?') THEN TRY_CAST(CASE WHEN length(c.published_utc) = 10 THEN c.published_utc || 'T00:00:00+00:00' ELSE regexp_replace(c.published_utc, 'Z$', '+00:00') END AS TIMESTAMPTZ) END) AS DATE) AS day,
           coalesce(c.title, '') <> '' AND coalesce(c.description, '') <> '' AS complete
    FROM mentions m JOIN cur c USING (article_id)
)
SELECT ticker, day, count(*) AS articles, count(*) FILTER (WHERE complete) AS complete
FROM dated WHERE day IS NOT NULL
GROUP BY ALL
