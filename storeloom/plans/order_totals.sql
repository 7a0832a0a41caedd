-- Each order id's net total over its stored lines, rounded once.
SELECT i.order_id, round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS order_total
FROM shop_order_items i
GROUP BY i.order_id
