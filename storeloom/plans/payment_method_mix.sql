-- Payments and their exact amount per UTC month of payment and method.
SELECT date_trunc('month', payment_date AT TIME ZONE 'UTC')::DATE AS month, method, count(*) AS payment_count,
       sum(amount) AS amount
FROM shop_payments
GROUP BY 1, 2
