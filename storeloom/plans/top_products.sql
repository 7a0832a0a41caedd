-- The ten products with the highest net revenue, ranked; ties go to the smaller id.
WITH r AS (
    SELECT p.id AS product_id, p.title, p.category, round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2) AS revenue
    FROM shop_order_items i
    JOIN shop_orders o ON o.id = i.order_id
    JOIN shop_products p ON p.id = i.product_id
    WHERE o.status <> 'cancelled'
    GROUP BY p.id, p.title, p.category
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY revenue DESC, product_id) AS rank, product_id, title, category, revenue FROM r
) WHERE rank <= 10
