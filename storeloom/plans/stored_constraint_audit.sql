-- Violations of every declared constraint of the five stored tables.
SELECT 'customers' AS table_name, 'not_null:id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM shop_customers
UNION ALL
SELECT 'customers' AS table_name, 'not_null:name' AS rule, count(*) FILTER (WHERE name IS NULL) AS violations FROM shop_customers
UNION ALL
SELECT 'customers' AS table_name, 'not_null:email' AS rule, count(*) FILTER (WHERE email IS NULL) AS violations FROM shop_customers
UNION ALL
SELECT 'customers' AS table_name, 'not_null:created_at' AS rule, count(*) FILTER (WHERE created_at IS NULL) AS violations FROM shop_customers
UNION ALL
SELECT 'customers', 'length:name', count(*) FILTER (WHERE length(name) > 100) FROM shop_customers
UNION ALL
SELECT 'customers', 'length:phone', count(*) FILTER (WHERE length(phone) > 20) FROM shop_customers
UNION ALL
SELECT 'customers', 'unique:id', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT id, count(*) AS n FROM shop_customers WHERE id IS NOT NULL GROUP BY id)
UNION ALL
SELECT 'customers', 'unique:email', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT email, count(*) AS n FROM shop_customers WHERE email IS NOT NULL GROUP BY email)
UNION ALL
SELECT 'products' AS table_name, 'not_null:id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM shop_products
UNION ALL
SELECT 'products' AS table_name, 'not_null:title' AS rule, count(*) FILTER (WHERE title IS NULL) AS violations FROM shop_products
UNION ALL
SELECT 'products' AS table_name, 'not_null:category' AS rule, count(*) FILTER (WHERE category IS NULL) AS violations FROM shop_products
UNION ALL
SELECT 'products' AS table_name, 'not_null:price' AS rule, count(*) FILTER (WHERE price IS NULL) AS violations FROM shop_products
UNION ALL
SELECT 'products' AS table_name, 'not_null:discount_percentage' AS rule, count(*) FILTER (WHERE discount_percentage IS NULL) AS violations FROM shop_products
UNION ALL
SELECT 'products' AS table_name, 'not_null:stock_quantity' AS rule, count(*) FILTER (WHERE stock_quantity IS NULL) AS violations FROM shop_products
UNION ALL
SELECT 'products' AS table_name, 'not_null:created_at' AS rule, count(*) FILTER (WHERE created_at IS NULL) AS violations FROM shop_products
UNION ALL
SELECT 'products' AS table_name, 'not_null:updated_at' AS rule, count(*) FILTER (WHERE updated_at IS NULL) AS violations FROM shop_products
UNION ALL
SELECT 'products', 'check:price', count(*) FILTER (WHERE NOT (price >= 0)) FROM shop_products
UNION ALL
SELECT 'products', 'check:discount_percentage', count(*) FILTER (WHERE NOT (discount_percentage BETWEEN 0 AND 100)) FROM shop_products
UNION ALL
SELECT 'products', 'check:stock_quantity', count(*) FILTER (WHERE NOT (stock_quantity >= 0)) FROM shop_products
UNION ALL
SELECT 'products', 'check:rating', count(*) FILTER (WHERE NOT (rating BETWEEN 0 AND 5)) FROM shop_products
UNION ALL
SELECT 'products', 'check:minimum_order_quantity', count(*) FILTER (WHERE NOT (minimum_order_quantity > 0)) FROM shop_products
UNION ALL
SELECT 'products', 'length:title', count(*) FILTER (WHERE length(title) > 200) FROM shop_products
UNION ALL
SELECT 'products', 'length:category', count(*) FILTER (WHERE length(category) > 100) FROM shop_products
UNION ALL
SELECT 'products', 'length:brand', count(*) FILTER (WHERE length(brand) > 100) FROM shop_products
UNION ALL
SELECT 'products', 'length:availability_status', count(*) FILTER (WHERE length(availability_status) > 30) FROM shop_products
UNION ALL
SELECT 'products', 'unique:id', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT id, count(*) AS n FROM shop_products WHERE id IS NOT NULL GROUP BY id)
UNION ALL
SELECT 'orders' AS table_name, 'not_null:id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM shop_orders
UNION ALL
SELECT 'orders' AS table_name, 'not_null:customer_id' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM shop_orders
UNION ALL
SELECT 'orders' AS table_name, 'not_null:order_date' AS rule, count(*) FILTER (WHERE order_date IS NULL) AS violations FROM shop_orders
UNION ALL
SELECT 'orders' AS table_name, 'not_null:status' AS rule, count(*) FILTER (WHERE status IS NULL) AS violations FROM shop_orders
UNION ALL
SELECT 'orders' AS table_name, 'not_null:total_amount' AS rule, count(*) FILTER (WHERE total_amount IS NULL) AS violations FROM shop_orders
UNION ALL
SELECT 'orders', 'check:status', count(*) FILTER (WHERE NOT (status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled'))) FROM shop_orders
UNION ALL
SELECT 'orders', 'check:total_amount', count(*) FILTER (WHERE NOT (total_amount >= 0)) FROM shop_orders
UNION ALL
SELECT 'orders', 'length:status', count(*) FILTER (WHERE length(status) > 30) FROM shop_orders
UNION ALL
SELECT 'orders', 'unique:id', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT id, count(*) AS n FROM shop_orders WHERE id IS NOT NULL GROUP BY id)
UNION ALL
SELECT 'orders', 'fk:customer_id', count(*) FROM shop_orders x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_customers p WHERE p.id = x.customer_id)
UNION ALL
SELECT 'order_items' AS table_name, 'not_null:id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM shop_order_items
UNION ALL
SELECT 'order_items' AS table_name, 'not_null:order_id' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM shop_order_items
UNION ALL
SELECT 'order_items' AS table_name, 'not_null:product_id' AS rule, count(*) FILTER (WHERE product_id IS NULL) AS violations FROM shop_order_items
UNION ALL
SELECT 'order_items' AS table_name, 'not_null:quantity' AS rule, count(*) FILTER (WHERE quantity IS NULL) AS violations FROM shop_order_items
UNION ALL
SELECT 'order_items' AS table_name, 'not_null:unit_price' AS rule, count(*) FILTER (WHERE unit_price IS NULL) AS violations FROM shop_order_items
UNION ALL
SELECT 'order_items' AS table_name, 'not_null:discount_percentage' AS rule, count(*) FILTER (WHERE discount_percentage IS NULL) AS violations FROM shop_order_items
UNION ALL
SELECT 'order_items', 'check:quantity', count(*) FILTER (WHERE NOT (quantity > 0)) FROM shop_order_items
UNION ALL
SELECT 'order_items', 'check:unit_price', count(*) FILTER (WHERE NOT (unit_price >= 0)) FROM shop_order_items
UNION ALL
SELECT 'order_items', 'check:discount_percentage', count(*) FILTER (WHERE NOT (discount_percentage BETWEEN 0 AND 100)) FROM shop_order_items
UNION ALL
SELECT 'order_items', 'unique:id', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT id, count(*) AS n FROM shop_order_items WHERE id IS NOT NULL GROUP BY id)
UNION ALL
SELECT 'order_items', 'unique:order_id,product_id', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT order_id, product_id, count(*) AS n FROM shop_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id)
UNION ALL
SELECT 'order_items', 'fk:order_id', count(*) FROM shop_order_items x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.id = x.order_id)
UNION ALL
SELECT 'order_items', 'fk:product_id', count(*) FROM shop_order_items x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = x.product_id)
UNION ALL
SELECT 'payments' AS table_name, 'not_null:id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM shop_payments
UNION ALL
SELECT 'payments' AS table_name, 'not_null:order_id' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM shop_payments
UNION ALL
SELECT 'payments' AS table_name, 'not_null:amount' AS rule, count(*) FILTER (WHERE amount IS NULL) AS violations FROM shop_payments
UNION ALL
SELECT 'payments' AS table_name, 'not_null:payment_date' AS rule, count(*) FILTER (WHERE payment_date IS NULL) AS violations FROM shop_payments
UNION ALL
SELECT 'payments' AS table_name, 'not_null:method' AS rule, count(*) FILTER (WHERE method IS NULL) AS violations FROM shop_payments
UNION ALL
SELECT 'payments', 'check:amount', count(*) FILTER (WHERE NOT (amount > 0)) FROM shop_payments
UNION ALL
SELECT 'payments', 'check:method', count(*) FILTER (WHERE NOT (method IN ('cash', 'card', 'bank_transfer', 'online'))) FROM shop_payments
UNION ALL
SELECT 'payments', 'length:method', count(*) FILTER (WHERE length(method) > 30) FROM shop_payments
UNION ALL
SELECT 'payments', 'unique:id', coalesce(sum(n - 1), 0)::BIGINT FROM (SELECT id, count(*) AS n FROM shop_payments WHERE id IS NOT NULL GROUP BY id)
UNION ALL
SELECT 'payments', 'fk:order_id', count(*) FROM shop_payments x WHERE x.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_orders p WHERE p.id = x.order_id)
