-- Each order id's invoice total: every line rounded, then summed.
SELECT i.order_id, sum(round(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01), 2)) AS invoice_total
FROM shop_order_items i
GROUP BY i.order_id
