-- Orders whose rounded-once total differs from the invoice-style total.
WITH t AS (
    SELECT i.order_id, round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS order_total, sum(round(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01), 2)) AS invoice_total
    FROM shop_order_items i
    GROUP BY i.order_id
)
SELECT order_id, order_total, invoice_total, invoice_total - order_total AS difference
FROM t
WHERE order_total <> invoice_total
