-- The five stored customers with the highest net spend; ties go to the smaller id.
WITH spend AS (
    SELECT o.customer_id, round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS total_spend
    FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
    WHERE o.status <> 'cancelled'
    GROUP BY o.customer_id
)
SELECT c.id AS customer_id, c.name, c.email, s.total_spend
FROM spend s JOIN shop_customers c ON c.id = s.customer_id
ORDER BY s.total_spend DESC, c.id
LIMIT 5
