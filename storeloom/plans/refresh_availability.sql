-- Stock-derived availability against the stored one.
SELECT id AS product_id, stock_quantity, availability_status AS stored_status,
       CASE WHEN stock_quantity < 10 THEN 'Low Stock' ELSE 'In Stock' END AS derived_status,
       availability_status IS DISTINCT FROM (CASE WHEN stock_quantity < 10 THEN 'Low Stock' ELSE 'In Stock' END) AS changed
FROM shop_products
