-- Normalised emails on several customer feed lines or already stored.
WITH e AS (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS email, name FROM customer_feed),
     g AS (SELECT email, count(*) AS feed_lines, count(DISTINCT name) AS distinct_names FROM e WHERE email <> '' GROUP BY email),
     s AS (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS email, max(id) AS stored_id FROM shop_customers GROUP BY 1)
SELECT g.email, g.feed_lines, g.distinct_names, s.stored_id
FROM g LEFT JOIN s ON s.email = g.email
WHERE g.feed_lines > 1 OR s.stored_id IS NOT NULL
