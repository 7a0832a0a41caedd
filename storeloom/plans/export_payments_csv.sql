-- Stored payments in the raw payment feed's text form.
SELECT id::VARCHAR AS id, order_id::VARCHAR AS order_id, amount::VARCHAR AS amount,
       strftime(payment_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS payment_date, method
FROM shop_payments
