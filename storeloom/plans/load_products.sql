-- Fate of every product feed row.
WITH 
pf AS (SELECT *, regexp_replace(title, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title_t, CASE WHEN regexp_full_match(regexp_replace(id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END AS raw_id, CASE WHEN regexp_full_match(regexp_replace(price, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(regexp_replace(price, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) END AS price_d,
                 CASE WHEN regexp_full_match(regexp_replace(discount_percentage, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(regexp_replace(discount_percentage, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38, 18)), 2) AS DECIMAL(5, 2)) END AS discount_d, CASE WHEN regexp_full_match(regexp_replace(stock_quantity, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(regexp_replace(stock_quantity, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(-?[0-9]+)', 1) AS INTEGER) END AS stock_i,
                 CASE WHEN regexp_full_match(regexp_replace(rating, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(regexp_replace(rating, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38, 18)), 2) AS DECIMAL(3, 2)) END AS rating_d, CASE WHEN regexp_full_match(regexp_replace(minimum_order_quantity, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(regexp_replace(minimum_order_quantity, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(-?[0-9]+)', 1) AS INTEGER) END AS min_qty_i,
                 CASE WHEN regexp_full_match(regexp_replace(created_at, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(regexp_replace(created_at, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS created_ts FROM product_feed),
ps AS (SELECT regexp_replace(title, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title_t, max(id) AS existing_id FROM shop_products GROUP BY 1),
po AS (
    SELECT f.*, s.existing_id,
           CASE WHEN (title IS NULL OR regexp_replace(title, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') THEN 'rejected' WHEN s.existing_id IS NOT NULL THEN 'existing'
                WHEN price_d IS NULL OR price_d < 0 OR length(f.title_t) > 200 OR (category IS NULL OR regexp_replace(category, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '')
                     OR discount_d IS NULL OR NOT discount_d BETWEEN 0 AND 100 OR stock_i IS NULL OR stock_i < 0
                     OR (NOT (rating IS NULL OR regexp_replace(rating, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (rating_d IS NULL OR NOT rating_d BETWEEN 0 AND 5))
                     OR (NOT (minimum_order_quantity IS NULL OR regexp_replace(minimum_order_quantity, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (min_qty_i IS NULL OR min_qty_i <= 0))
                     OR created_ts IS NULL THEN 'rejected'
                ELSE 'inserted' END AS outcome,
           CASE WHEN (title IS NULL OR regexp_replace(title, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') THEN 'missing required field: title'
                WHEN s.existing_id IS NOT NULL THEN NULL
                WHEN price_d IS NULL THEN 'price missing or non-numeric (raw: ' || '''' || coalesce(price, 'nan') || '''' || ')'
                WHEN price_d < 0 THEN 'negative price violates CHECK constraint'
                WHEN length(f.title_t) > 200 THEN 'constraint violated: title'
                WHEN (category IS NULL OR regexp_replace(category, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') THEN 'constraint violated: category'
                WHEN discount_d IS NULL OR NOT discount_d BETWEEN 0 AND 100 THEN 'constraint violated: discount_percentage'
                WHEN stock_i IS NULL OR stock_i < 0 THEN 'constraint violated: stock_quantity'
                WHEN NOT (rating IS NULL OR regexp_replace(rating, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (rating_d IS NULL OR NOT rating_d BETWEEN 0 AND 5) THEN 'constraint violated: rating'
                WHEN NOT (minimum_order_quantity IS NULL OR regexp_replace(minimum_order_quantity, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AND (min_qty_i IS NULL OR min_qty_i <= 0) THEN 'constraint violated: minimum_order_quantity'
                WHEN created_ts IS NULL THEN 'constraint violated: created_at' END AS rejection_reason
    FROM pf f LEFT JOIN ps s ON s.title_t = f.title_t),
prod AS (
    SELECT *, CASE WHEN outcome = 'existing' THEN existing_id
                   WHEN outcome = 'inserted' THEN (SELECT coalesce(max(id), 0) + 1 FROM shop_products) + row_number() OVER (PARTITION BY outcome = 'inserted' ORDER BY line_no) - 1
              END AS product_id
    FROM po),
prod_map AS (
    SELECT raw_id, product_id FROM (
        SELECT raw_id, product_id,
               row_number() OVER (PARTITION BY raw_id ORDER BY outcome = 'inserted' DESC, line_no DESC) AS rn
        FROM prod WHERE outcome IN ('inserted', 'existing') AND raw_id IS NOT NULL)
    WHERE rn = 1)
SELECT line_no, outcome, product_id, rejection_reason FROM prod
