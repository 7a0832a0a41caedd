-- Stored order lines in the raw order-line feed's text form.
SELECT id::VARCHAR AS id, order_id::VARCHAR AS order_id, product_id::VARCHAR AS product_id,
       quantity::VARCHAR AS quantity, unit_price::VARCHAR AS unit_price,
       discount_percentage::VARCHAR AS discount_percentage
FROM shop_order_items
