-- Orders that no order line refers to.
SELECT o.id AS order_id, o.customer_id, o.order_date, o.status, o.total_amount
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.id)
