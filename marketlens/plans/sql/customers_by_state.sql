-- Customer records per state: distinct customer_id per exact state text, nulls left out.
SELECT customer_state, count(DISTINCT customer_id) AS customers
FROM customers
WHERE customer_state IS NOT NULL
GROUP BY customer_state
