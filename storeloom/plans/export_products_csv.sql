-- Stored products in the raw product feed's text form.
SELECT id::VARCHAR AS id, title, description, category, brand, price::VARCHAR AS price,
       discount_percentage::VARCHAR AS discount_percentage, stock_quantity::VARCHAR AS stock_quantity,
       rating::VARCHAR AS rating, availability_status, minimum_order_quantity::VARCHAR AS minimum_order_quantity,
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS created_at,
       strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS updated_at
FROM shop_products
