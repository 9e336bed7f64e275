-- Per payment type over distinct payment rows: payments, orders, total and mean value, mean installments.
SELECT payment_type,
       count(*) AS payments,
       count(DISTINCT order_id) AS orders,
       sum(payment_value) AS total_value,
       avg(payment_value) AS mean_value,
       avg(payment_installments) AS mean_installments
FROM (SELECT DISTINCT * FROM order_payments)
WHERE payment_type IS NOT NULL
GROUP BY payment_type
