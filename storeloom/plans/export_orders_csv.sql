-- Stored orders in the raw order feed's text form.
SELECT id::VARCHAR AS id, customer_id::VARCHAR AS customer_id,
       strftime(order_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS order_date, status,
       total_amount::VARCHAR AS total_amount
FROM shop_orders
