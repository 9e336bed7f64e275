-- Sellers per state: distinct seller_id per exact state text, nulls left out.
SELECT seller_state, count(DISTINCT seller_id) AS sellers
FROM sellers
WHERE seller_state IS NOT NULL
GROUP BY seller_state
