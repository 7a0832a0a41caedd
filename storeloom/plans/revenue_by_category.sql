-- Net revenue per product category over lines of non-cancelled orders, largest first.
SELECT p.category, round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS total_revenue
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_products p ON p.id = i.product_id
WHERE o.status <> 'cancelled'
GROUP BY p.category
ORDER BY total_revenue DESC, p.category
