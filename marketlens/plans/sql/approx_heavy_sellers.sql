-- Sellers holding at least one percent of all order lines, with their exact line counts.
SELECT seller_id, count(*) AS approx_lines
FROM order_lines
GROUP BY seller_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_lines)
