-- The five highest-spending customers of each UTC month.
WITH s AS (
    SELECT date_trunc('month', o.order_date AT TIME ZONE 'UTC')::DATE AS month, o.customer_id,
           round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS spend
    FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
    WHERE o.status <> 'cancelled'
    GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY spend DESC, customer_id) AS rank FROM s
)
SELECT r.month, r.rank, r.customer_id, c.name, c.email, r.spend
FROM r LEFT JOIN shop_customers c ON c.id = r.customer_id
WHERE r.rank <= 5
