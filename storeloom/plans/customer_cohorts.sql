-- Customers and revenue by first-purchase month and whole months since it.
WITH so AS (
    SELECT o.id, o.customer_id, date_trunc('month', o.order_date AT TIME ZONE 'UTC')::DATE AS month, sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)) AS revenue
    FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
    WHERE o.status <> 'cancelled'
    GROUP BY 1, 2, 3
), c AS (
    SELECT so.*, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM so
)
SELECT cohort_month, (datediff('month', cohort_month, month))::INTEGER AS month_offset,
       count(DISTINCT customer_id) AS customers, round(sum(revenue), 2) AS revenue
FROM c
GROUP BY 1, 2
