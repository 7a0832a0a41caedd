-- Spend, order count and first and last order date per stored customer with sales.
SELECT c.id AS customer_id, c.name, c.email, count(DISTINCT o.id) AS order_count, round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS total_spend,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_customers c ON c.id = o.customer_id
WHERE o.status <> 'cancelled'
GROUP BY c.id, c.name, c.email
