-- Raw ids on several lines of a feed, with the number of distinct row contents.
SELECT 'customer_feed' AS feed, raw_id, sum(n)::BIGINT AS line_count, count(*) AS distinct_rows
FROM (SELECT regexp_replace(id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS raw_id, id, name, email, phone, address, created_at, count(*) AS n FROM customer_feed WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY raw_id HAVING sum(n) > 1
UNION ALL
SELECT 'product_feed' AS feed, raw_id, sum(n)::BIGINT AS line_count, count(*) AS distinct_rows
FROM (SELECT regexp_replace(id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS raw_id, id, title, description, category, brand, price, discount_percentage, stock_quantity, rating, availability_status, minimum_order_quantity, created_at, updated_at, count(*) AS n FROM product_feed WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY raw_id HAVING sum(n) > 1
UNION ALL
SELECT 'order_feed' AS feed, raw_id, sum(n)::BIGINT AS line_count, count(*) AS distinct_rows
FROM (SELECT regexp_replace(id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS raw_id, id, customer_id, order_date, status, total_amount, count(*) AS n FROM order_feed WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY raw_id HAVING sum(n) > 1
UNION ALL
SELECT 'order_item_feed' AS feed, raw_id, sum(n)::BIGINT AS line_count, count(*) AS distinct_rows
FROM (SELECT regexp_replace(id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS raw_id, id, order_id, product_id, quantity, unit_price, discount_percentage, count(*) AS n FROM order_item_feed WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY raw_id HAVING sum(n) > 1
UNION ALL
SELECT 'payment_feed' AS feed, raw_id, sum(n)::BIGINT AS line_count, count(*) AS distinct_rows
FROM (SELECT regexp_replace(id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS raw_id, id, order_id, amount, payment_date, method, count(*) AS n FROM payment_feed WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY raw_id HAVING sum(n) > 1
