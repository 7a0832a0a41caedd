-- Orders per UTC month and status, all orders.
SELECT date_trunc('month', order_date AT TIME ZONE 'UTC')::DATE AS month, status, count(*) AS order_count
FROM shop_orders
GROUP BY 1, 2
