-- Current articles published 2026-03-22 through 2026-03-29 (UTC dates).
WITH cur AS (
    SELECT * FROM feed_articles
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_ts DESC) = 1
),
timed AS (SELECT article_id, CASE WHEN regexp_full_match(coalesce(published_utc, ''), '\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00))?') THEN TRY_CAST(CASE WHEN length(published_utc) = 10 THEN published_utc || 'T00:00:00+00:00' ELSE regexp_replace(published_utc, 'Z$', '+00:00') END AS TIMESTAMPTZ) END AS published_ts FROM cur)
SELECT article_id, published_ts FROM timed
WHERE published_ts >= TIMESTAMPTZ '2026-03-22 00:00:00+00' AND published_ts < TIMESTAMPTZ '2026-03-30 00:00:00+00'
