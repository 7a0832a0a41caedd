-- Each category's revenue and its share of all revenue over lines with a known product.
WITH c AS (
    SELECT p.category, sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)) AS revenue
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN shop_products p ON p.id = i.product_id
    WHERE o.status <> 'cancelled'
    GROUP BY p.category
)
SELECT category, round(revenue, 2) AS revenue, revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS share
FROM c
