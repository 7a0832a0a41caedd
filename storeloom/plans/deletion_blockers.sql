-- Rows whose foreign key forbids deleting each customer, product and order.
SELECT 'customers' AS table_name, c.id, count(o.id) AS referencing_rows, count(o.id) = 0 AS deletable
FROM shop_customers c LEFT JOIN shop_orders o ON o.customer_id = c.id GROUP BY c.id
UNION ALL
SELECT 'products', p.id, count(i.id), count(i.id) = 0
FROM shop_products p LEFT JOIN shop_order_items i ON i.product_id = p.id GROUP BY p.id
UNION ALL
SELECT 'orders', o.id, count(y.id), count(y.id) = 0
FROM shop_orders o LEFT JOIN shop_payments y ON y.order_id = o.id GROUP BY o.id
