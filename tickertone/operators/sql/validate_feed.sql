-- Defects of every distinct delivery.
WITH d AS (
    SELECT article_id, received_ts, count(*) AS repeats,
           any_value(published_utc) AS published_utc, any_value(title) AS title,
           any_value(description) AS description, any_value(tickers) AS tickers, any_value(publisher) AS publisher
    FROM feed_articles GROUP BY article_id, received_ts
),
checks AS (
    SELECT article_id, received_ts, repeats,
           CASE WHEN regexp_full_match(coalesce(published_utc, ''), '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00))?') THEN TRY_CAST(CASE WHEN length(published_utc) = 10 THEN published_utc || 'T00:00:00+00:00' ELSE regexp_replace(published_utc, 'Z$', '+00:00') END AS TIMESTAMPTZ) END IS NULL AS bad_time,
           coalesce(title, '') = '' AS no_title,
           coalesce(description, '') = '' AS no_description,
           coalesce(len(list_filter(tickers, lambda x: nullif(upper(regexp_replace(x, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') IS NOT NULL)), 0) = 0 AS no_tickers,
           publisher.name IS NULL AS no_publisher
    FROM d
)
SELECT article_id, received_ts, repeats,
       list_filter([CASE WHEN bad_time THEN 'bad_time' END, CASE WHEN no_title THEN 'no_title' END,
                    CASE WHEN no_description THEN 'no_description' END, CASE WHEN no_tickers THEN 'no_tickers' END,
                    CASE WHEN no_publisher THEN 'no_publisher' END], lambda x: x IS NOT NULL) AS problems,
       NOT bad_time AND NOT no_tickers AS usable
FROM checks
