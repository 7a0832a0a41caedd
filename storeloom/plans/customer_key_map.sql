-- Raw customer id to stored id after the customer load.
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
    WHERE rn = 1)
SELECT raw_id, customer_id FROM cust_map
