-- Exact distinct buying customers per UTC month (the approximate job must lie within 5%).
SELECT date_trunc('month', o.order_date AT TIME ZONE 'UTC')::DATE AS month, count(DISTINCT o.customer_id) AS customers
FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
WHERE o.status <> 'cancelled'
GROUP BY 1
