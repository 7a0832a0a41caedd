-- Orders with sale lines and net revenue per UTC calendar day.
SELECT (o.order_date AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT o.id) AS order_count, round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS revenue
FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
WHERE o.status <> 'cancelled'
GROUP BY 1
