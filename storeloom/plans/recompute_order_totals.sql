-- The orders table with totals replaced by the rounded line total where the order has lines.
WITH t AS (SELECT i.order_id, round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS total FROM shop_order_items i GROUP BY i.order_id)
SELECT o.id, o.customer_id, o.order_date, o.status, coalesce(t.total, o.total_amount)::DECIMAL(10, 2) AS total_amount
FROM shop_orders o LEFT JOIN t ON t.order_id = o.id
