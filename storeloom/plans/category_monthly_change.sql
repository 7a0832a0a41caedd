-- Month-over-month net revenue change within each category (gaps skipped).
WITH m AS (
    SELECT p.category, date_trunc('month', o.order_date AT TIME ZONE 'UTC')::DATE AS month, sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)) AS revenue
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN shop_products p ON p.id = i.product_id
    WHERE o.status <> 'cancelled'
    GROUP BY 1, 2
)
SELECT category, month, round(revenue, 2) AS revenue,
       round(lag(revenue) OVER (PARTITION BY category ORDER BY month), 2) AS previous_month_revenue,
       round(revenue - lag(revenue) OVER (PARTITION BY category ORDER BY month), 2) AS revenue_change
FROM m
