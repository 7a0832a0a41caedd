-- Net revenue per product category and UTC month over non-cancelled orders.
SELECT p.category, date_trunc('month', o.order_date AT TIME ZONE 'UTC')::DATE AS month, round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS revenue
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_products p ON p.id = i.product_id
WHERE o.status <> 'cancelled'
GROUP BY 1, 2
