-- One news request per default-watchlist ticker for the week to 2026-03-29.
WITH watch AS (
    SELECT DISTINCT nullif(upper(regexp_replace(ticker, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') AS ticker
    FROM watch_entries
    WHERE list_name = 'default' AND nullif(upper(regexp_replace(ticker, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '') IS NOT NULL
)
SELECT ticker, DATE '2026-03-22' AS gte, DATE '2026-03-29' AS lte, 20 AS req_limit,
       'published_utc' AS sort_by, 'desc' AS direction
FROM watch
