-- Per order: rounded line total, amount paid, payment count and balance.
WITH t AS (SELECT i.order_id, round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS order_total FROM shop_order_items i GROUP BY i.order_id),
     p AS (SELECT order_id, sum(amount) AS paid, count(*) AS n FROM shop_payments GROUP BY order_id)
SELECT o.id AS order_id, o.status, coalesce(t.order_total, 0) AS order_total, coalesce(p.paid, 0) AS paid_amount,
       coalesce(p.n, 0) AS payment_count, coalesce(t.order_total, 0) - coalesce(p.paid, 0) AS balance
FROM shop_orders o
LEFT JOIN t ON t.order_id = o.id
LEFT JOIN p ON p.order_id = o.id
