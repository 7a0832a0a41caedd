-- Orders with lines whose stored total differs from the rounded line total.
WITH t AS (SELECT i.order_id, round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS computed_total FROM shop_order_items i GROUP BY i.order_id)
SELECT o.id AS order_id, o.status, o.total_amount AS stored_total, t.computed_total,
       o.total_amount - t.computed_total AS difference
FROM shop_orders o JOIN t ON t.order_id = o.id
WHERE o.total_amount <> t.computed_total
