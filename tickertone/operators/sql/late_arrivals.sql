-- Articles first delivered more than 24 hours after publication.
WITH first AS (
    SELECT article_id, received_ts AS first_received_ts, CASE WHEN regexp_full_match(coalesce(published_utc, ''), '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00))?') THEN TRY_CAST(CASE WHEN length(published_utc) = 10 THEN published_utc || 'T00:00:00+00:00' ELSE regexp_replace(published_utc, 'Z$', '+00:00') END AS TIMESTAMPTZ) END AS published_ts
    FROM feed_articles
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_ts) = 1
)
SELECT article_id, published_ts, first_received_ts,
       (epoch_us(first_received_ts) - epoch_us(published_ts)) / 3600000000.0 AS delay_hours
FROM first
WHERE published_ts IS NOT NULL AND (epoch_us(first_received_ts) - epoch_us(published_ts)) / 3600000000.0 > 24
