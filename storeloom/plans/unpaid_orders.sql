-- Non-cancelled orders without any payment, with their rounded line total.
WITH t AS (SELECT i.order_id, round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS order_total FROM shop_order_items i GROUP BY i.order_id)
SELECT o.id AS order_id, o.customer_id, o.order_date, o.status, coalesce(t.order_total, 0) AS order_total
FROM shop_orders o LEFT JOIN t ON t.order_id = o.id
WHERE o.status <> 'cancelled' AND NOT EXISTS (SELECT 1 FROM shop_payments p WHERE p.order_id = o.id)
