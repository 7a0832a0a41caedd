-- Units, distinct orders and net revenue per stored product sold in non-cancelled orders.
SELECT p.id AS product_id, p.title, p.category, sum(i.quantity)::BIGINT AS units, count(DISTINCT i.order_id) AS order_count,
       round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS revenue
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_products p ON p.id = i.product_id
WHERE o.status <> 'cancelled'
GROUP BY p.id, p.title, p.category
