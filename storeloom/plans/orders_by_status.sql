-- Orders per status, all orders, with the coarse status group.
SELECT status, count(*) AS order_count,
       CASE status WHEN 'delivered' THEN 'Completed' WHEN 'cancelled' THEN 'Not Completed'
                   WHEN 'pending' THEN 'In Progress' WHEN 'processing' THEN 'In Progress'
                   WHEN 'shipped' THEN 'In Transit' END AS status_group
FROM shop_orders
GROUP BY status
ORDER BY order_count DESC, status
