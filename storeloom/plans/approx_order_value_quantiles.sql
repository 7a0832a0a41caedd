-- Exact order values per UTC month: count and nearest-rank quantiles.
WITH v AS (
    SELECT date_trunc('month', o.order_date AT TIME ZONE 'UTC')::DATE AS month, round(sum(i.quantity * i.unit_price * (1 - i.discount_percentage * 0.01)), 2)::DOUBLE AS value
    FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id
    WHERE o.status <> 'cancelled'
    GROUP BY o.id, 1
)
SELECT month, count(*) AS order_count, quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.9) AS p90,
       quantile_disc(value, 0.99) AS p99
FROM v GROUP BY month
