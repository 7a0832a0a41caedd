-- Net revenue per UTC month over lines of non-cancelled orders (the running total once every line has arrived).
SELECT date_trunc('month', o.order_date AT TIME ZONE 'UTC')::DATE AS month,
       round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS revenue
FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
WHERE o.status <> 'cancelled'
GROUP BY 1
