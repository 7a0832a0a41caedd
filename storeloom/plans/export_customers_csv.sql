-- Stored customers in the raw customer feed's text form.
SELECT id::VARCHAR AS id, name, email, phone, address,
       strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS created_at
FROM shop_customers
