-- Fate of every payment feed row.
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
yf AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(amount, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN TRY_CAST(round(TRY_CAST(regexp_replace(amount, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) END AS amount_d, lower(regexp_replace(method, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS method_n, CASE WHEN regexp_full_match(regexp_replace(order_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '-?[0-9]+(\.0*)?') THEN TRY_CAST(regexp_extract(regexp_replace(order_id, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '^(-?[0-9]+)', 1) AS BIGINT) END AS order_raw,
                 CASE WHEN regexp_full_match(regexp_replace(payment_date, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?') THEN TRY_CAST(replace(regexp_replace(payment_date, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'T', ' ') AS TIMESTAMP) END AS paid_ts FROM payment_feed),
yl AS (
    SELECT f.*, om.order_id AS order_mapped,
           CASE WHEN amount_d IS NULL THEN 'amount missing or non-numeric (raw: ' || '''' || coalesce(f.amount, 'nan') || '''' || ')'
                WHEN amount_d <= 0 THEN 'amount must be > 0 (CHECK constraint)'
                WHEN method_n IS NULL OR method_n NOT IN ('cash', 'card', 'bank_transfer', 'online') THEN 'invalid payment method: ' || '''' || coalesce(method_n, 'nan') || ''''
                WHEN f.order_id IS NOT NULL AND order_raw IS NULL THEN 'order_id not numeric:' || '''' || f.order_id || ''''
                WHEN om.order_id IS NULL THEN 'order_id ' || coalesce(f.order_id, 'nan') || ' does not exist or was rejected (orphan FK)'
                WHEN paid_ts IS NULL THEN 'constraint violated: payment_date' END AS loc
    FROM yf f LEFT JOIN ord_map om ON om.raw_id = f.order_raw),
yc AS (SELECT *, min(CASE WHEN loc IS NULL THEN line_no END) OVER (PARTITION BY order_raw, amount_d, method, payment_date) AS claim
          FROM yl),
yo AS (
    SELECT *, CASE WHEN claim < line_no THEN 'duplicate payment row' ELSE loc END AS rejection_reason FROM yc),
pay AS (
    SELECT *, CASE WHEN rejection_reason IS NULL THEN 'inserted' ELSE 'rejected' END AS outcome,
           CASE WHEN rejection_reason IS NULL
                THEN (SELECT coalesce(max(id), 0) + 1 FROM shop_payments) + row_number() OVER (PARTITION BY rejection_reason IS NULL ORDER BY line_no) - 1 END AS payment_id
    FROM yo)
SELECT line_no, outcome, payment_id, CASE WHEN outcome = 'inserted' THEN order_mapped END AS order_id,
       CASE WHEN outcome = 'inserted' THEN amount_d END AS amount, CASE WHEN outcome = 'inserted' THEN paid_ts END AS payment_date,
       CASE WHEN outcome = 'inserted' THEN method_n END AS method, rejection_reason
FROM pay
