-- Per order over distinct line rows: total price, mean freight, number of lines.
SELECT order_id, sum(price) AS total_price, avg(freight_value) AS mean_freight, count(*) AS item_count
FROM (SELECT DISTINCT * FROM order_lines)
GROUP BY order_id
