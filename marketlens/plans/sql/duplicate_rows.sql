-- Whole-row repeats per raw table: rows beyond the first of each identical group, and their percent.
WITH t AS (
  SELECT 'market_orders' AS table_name, (SELECT count(*) FROM market_orders) AS n,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM market_orders)) AS d
  UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines))
  UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM order_reviews), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews))
  UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments))
  UNION ALL SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM (SELECT DISTINCT * FROM products))
  UNION ALL SELECT 'customers', (SELECT count(*) FROM customers), (SELECT count(*) FROM (SELECT DISTINCT * FROM customers))
  UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers), (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers))
  UNION ALL SELECT 'geolocation', (SELECT count(*) FROM geolocation), (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation))
  UNION ALL SELECT 'category_names', (SELECT count(*) FROM category_names), (SELECT count(*) FROM (SELECT DISTINCT * FROM category_names))
)
SELECT table_name, n - d AS duplicate_rows,
       CASE WHEN n = 0 THEN 0.0 ELSE round_even((n - d) * 100.0 / n, 2) END AS duplicate_percent
FROM t
