-- Payments made more than seven days after their order.
SELECT p.id AS payment_id, p.order_id, o.status, o.order_date, p.payment_date,
       (epoch_us(p.payment_date) - epoch_us(o.order_date)) // 1000000 AS delay_seconds
FROM shop_payments p JOIN shop_orders o ON o.id = p.order_id
WHERE epoch_us(p.payment_date) - epoch_us(o.order_date) > 604800000000
