-- Orders, revenue and average order value per UTC month; the average is rounded exactly
-- (integer arithmetic on micro-cents, halves away from zero).
WITH m AS (
    SELECT date_trunc('month', o.order_date AT TIME ZONE 'UTC')::DATE AS month,
           count(DISTINCT o.id) AS n, sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)) AS revenue
    FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
    WHERE o.status <> 'cancelled'
    GROUP BY 1
)
SELECT month, n AS order_count, round(revenue, 2) AS revenue,
       ((2 * (revenue * 1000000)::HUGEINT + n * 10000) // (2 * n * 10000))::DECIMAL(38, 0) * 0.01 AS avg_order_value
FROM m
