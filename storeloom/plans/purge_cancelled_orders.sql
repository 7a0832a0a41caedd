-- Cancelled orders dated before 2025-07-01 UTC: deleted with their lines, or blocked by a payment.
SELECT o.id AS order_id,
       CASE WHEN EXISTS (SELECT 1 FROM shop_payments p WHERE p.order_id = o.id) THEN 'blocked' ELSE 'deleted' END AS outcome,
       CASE WHEN EXISTS (SELECT 1 FROM shop_payments p WHERE p.order_id = o.id) THEN 0
            ELSE (SELECT count(*) FROM shop_order_items i WHERE i.order_id = o.id) END AS lines_deleted
FROM shop_orders o
WHERE o.status = 'cancelled' AND o.order_date < TIMESTAMPTZ '2025-07-01 00:00:00+00:00'
