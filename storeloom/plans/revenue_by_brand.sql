-- Net revenue and units per brand; products without a brand form one NULL group.
SELECT p.brand, round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS revenue, sum(i.quantity)::BIGINT AS units
FROM shop_order_items i
JOIN shop_orders o ON o.id = i.order_id
JOIN shop_products p ON p.id = i.product_id
WHERE o.status <> 'cancelled'
GROUP BY p.brand
