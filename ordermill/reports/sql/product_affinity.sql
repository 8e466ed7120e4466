-- Each product's five partners with the most shared buyers.
WITH reach AS (
    SELECT product, count(*) AS buyers FROM products_bought GROUP BY ALL
)
SELECT
    l.product,
    row_number() OVER (PARTITION BY l.product ORDER BY shared_buyers DESC, other_product)::INTEGER AS position,
    other_product, shared_buyers,
    shared_buyers / a.buyers AS confidence,
    confidence / (b.buyers / (SELECT count(DISTINCT customer_id) FROM products_bought)) AS lift
FROM product_links l JOIN reach a ON l.product = a.product JOIN reach b ON other_product = b.product
QUALIFY position <= 5
