-- Net revenue per UTC calendar months, previous month's revenue and the change (unrounded difference, then rounded).
WITH m AS (
    SELECT date_trunc('month', o.order_date AT TIME ZONE 'UTC')::DATE AS month, sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)) AS revenue
    FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
    WHERE o.status <> 'cancelled'
    GROUP BY 1
)
SELECT month, round(revenue, 2) AS revenue,
       round(lag(revenue) OVER (ORDER BY month), 2) AS previous_month_revenue,
       round(revenue - lag(revenue) OVER (ORDER BY month), 2) AS revenue_change
FROM m
ORDER BY month
