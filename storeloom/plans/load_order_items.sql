-- Fate of every order-line feed row.
WITH 
cf AS (SELECT *, lower(regexp_replace(email, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS email_n, CASE WHEN regexp_full_match(regexp_replace(created_at, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(regexp_replace(created_at, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS created_ts, CASE WHEN regexp_full_match(regexp_replace(id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END AS raw_id FROM customer_feed),
cd AS (SELECT *, line_no > min(line_no) OVER (PARTITION BY id, name, email, phone, address, created_at) AS is_repeat FROM cf),
cs AS (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS email_n, max(id) AS existing_id FROM shop_customers GROUP BY 1),
cr AS (
    SELECT d.*, s.existing_id,
           CASE WHEN is_repeat THEN 'exact duplicate row'
                WHEN (name IS NULL OR regexp_replace(name, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') THEN 'missing required field: name'
                WHEN (email IS NULL OR regexp_replace(email, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') THEN 'missing required field: email'
                WHEN NOT contains(d.email_n, '@') THEN 'invalid email format' END AS pre,
           CASE WHEN length(phone) > 20 THEN 'phone exceeds VARCHAR(20) limit: ' || '''' || phone || ''''
                WHEN length(name) > 100 THEN 'constraint violated: name'
                WHEN address IS NOT NULL AND NOT CASE WHEN address IS NULL THEN NULL WHEN json_valid(address) THEN json_type(address) = 'OBJECT' ELSE false END THEN 'constraint violated: address'
                WHEN created_ts IS NULL THEN 'constraint violated: created_at' END AS loc
    FROM cd d LEFT JOIN cs s ON s.email_n = d.email_n),
cc AS (SELECT *, min(CASE WHEN pre IS NULL AND existing_id IS NULL AND loc IS NULL THEN line_no END)
                        OVER (PARTITION BY email_n) AS claim FROM cr),
co AS (
    SELECT *,
           CASE WHEN pre IS NOT NULL THEN 'rejected' WHEN existing_id IS NOT NULL THEN 'existing'
                WHEN claim < line_no OR loc IS NOT NULL THEN 'rejected' ELSE 'inserted' END AS outcome,
           CASE WHEN pre IS NOT NULL THEN pre WHEN existing_id IS NOT NULL THEN NULL
                WHEN claim < line_no THEN 'duplicate email (violates UNIQUE constraint)' ELSE loc END AS rejection_reason
    FROM cc),
cust AS (
    SELECT *, CASE WHEN outcome = 'existing' THEN existing_id
                   WHEN outcome = 'inserted' THEN (SELECT coalesce(max(id), 0) + 1 FROM shop_customers) + row_number() OVER (PARTITION BY outcome = 'inserted' ORDER BY line_no) - 1
              END AS customer_id
    FROM co),
cust_map AS (
    SELECT raw_id, customer_id FROM (
        SELECT raw_id, customer_id,
               row_number() OVER (PARTITION BY raw_id ORDER BY outcome = 'inserted' DESC, line_no DESC) AS rn
        FROM cust WHERE outcome IN ('inserted', 'existing') AND raw_id IS NOT NULL)
    WHERE rn = 1),
of AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(regexp_replace(id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END AS raw_id, CASE WHEN regexp_full_match(regexp_replace(customer_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(regexp_replace(customer_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END AS customer_raw, lower(regexp_replace(status, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS status_n,
                 CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(regexp_replace(order_date, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS order_ts FROM order_feed),
oo AS (
    SELECT f.*, m.customer_id AS customer_mapped,
           CASE WHEN (f.customer_id IS NULL OR regexp_replace(f.customer_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') THEN 'missing required field: customer_id'
                WHEN customer_raw IS NULL THEN 'customer_id not numeric:' || '''' || f.customer_id || ''''
                WHEN status_n IS NULL OR status_n NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled') THEN 'invalid status value: ' || '''' || coalesce(status_n, 'nan') || ''''
                WHEN m.customer_id IS NULL THEN 'customer_id ' || customer_raw::VARCHAR || ' does not exist or was rejected (orphan FK)'
                WHEN order_ts IS NULL THEN 'constraint violated: order_date' END AS rejection_reason
    FROM of f LEFT JOIN cust_map m ON m.raw_id = f.customer_raw),
ord AS (
    SELECT *, CASE WHEN rejection_reason IS NULL THEN 'inserted' ELSE 'rejected' END AS outcome,
           CASE WHEN rejection_reason IS NULL
                THEN (SELECT coalesce(max(id), 0) + 1 FROM shop_orders) + row_number() OVER (PARTITION BY rejection_reason IS NULL ORDER BY line_no) - 1 END AS order_id
    FROM oo),
ord_map AS (
    SELECT raw_id, order_id FROM (
        SELECT raw_id, order_id, row_number() OVER (PARTITION BY raw_id ORDER BY line_no DESC) AS rn
        FROM ord WHERE outcome = 'inserted' AND raw_id IS NOT NULL)
    WHERE rn = 1),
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
    WHERE rn = 1),
if AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(quantity, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(regexp_replace(quantity, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(-?[0-9]+)', 1) AS INTEGER) END AS qty, CASE WHEN regexp_full_match(regexp_replace(order_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(regexp_replace(order_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END AS order_raw, CASE WHEN regexp_full_match(regexp_replace(product_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(regexp_replace(product_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END AS product_raw,
                 CASE WHEN regexp_full_match(regexp_replace(unit_price, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(regexp_replace(unit_price, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) END AS price_d, CASE WHEN regexp_full_match(regexp_replace(discount_percentage, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(regexp_replace(discount_percentage, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38, 18)), 2) AS DECIMAL(5, 2)) END AS discount_d FROM order_item_feed),
il AS (
    SELECT f.*, om.order_id AS order_mapped, pm.product_id AS product_mapped,
           CASE WHEN qty IS NULL THEN 'quantity not an integer: ' || '''' || coalesce(f.quantity, 'nan') || ''''
                WHEN qty <= 0 THEN 'quantity must be > 0  (CHECK constraint)'
                WHEN (f.order_id IS NOT NULL AND order_raw IS NULL) OR (f.product_id IS NOT NULL AND product_raw IS NULL)
                     THEN 'order_id or product_id is not numeric'
                WHEN om.order_id IS NULL THEN 'order_id ' || coalesce(f.order_id, 'nan') || ' does not exist or was rejected (orphan FK)'
                WHEN pm.product_id IS NULL THEN 'product_id ' || coalesce(f.product_id, 'nan') || ' does not exist or was rejected (orphan FK)'
                WHEN price_d IS NULL OR price_d < 0 THEN 'constraint violated: unit_price'
                WHEN discount_d IS NULL OR NOT discount_d BETWEEN 0 AND 100 THEN 'constraint violated: discount_percentage'
           END AS loc
    FROM if f LEFT JOIN ord_map om ON om.raw_id = f.order_raw LEFT JOIN prod_map pm ON pm.raw_id = f.product_raw),
ic AS (SELECT *, min(CASE WHEN loc IS NULL THEN line_no END) OVER (PARTITION BY order_mapped, product_mapped) AS claim FROM il),
io AS (
    SELECT *, CASE WHEN loc IS NOT NULL THEN loc
                   WHEN claim < line_no THEN 'constraint violated: unique (order_id, product_id)' END AS rejection_reason
    FROM ic),
item AS (
    SELECT *, CASE WHEN rejection_reason IS NULL THEN 'inserted' ELSE 'rejected' END AS outcome,
           CASE WHEN rejection_reason IS NULL
                THEN (SELECT coalesce(max(id), 0) + 1 FROM shop_order_items) + row_number() OVER (PARTITION BY rejection_reason IS NULL ORDER BY line_no) - 1 END AS order_item_id
    FROM io)
SELECT line_no, outcome, order_item_id, CASE WHEN outcome = 'inserted' THEN order_mapped END AS order_id,
       CASE WHEN outcome = 'inserted' THEN product_mapped END AS product_id, CASE WHEN outcome = 'inserted' THEN qty END AS quantity,
       CASE WHEN outcome = 'inserted' THEN price_d END AS unit_price,
       CASE WHEN outcome = 'inserted' THEN discount_d END AS discount_percentage, rejection_reason
FROM item
