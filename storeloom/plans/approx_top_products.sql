-- Exact line counts of products on at least 1% of all order lines.
WITH c AS (SELECT product_id, count(*) AS line_count FROM shop_order_items GROUP BY product_id)
SELECT product_id, line_count FROM c WHERE line_count >= 0.01 * (SELECT count(*) FROM shop_order_items)
