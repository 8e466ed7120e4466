-- Sets of products with enough common buyers, grown one product at a time.
WITH RECURSIVE everyone AS (
    SELECT count(DISTINCT customer_id) AS n FROM products_bought
), singles AS (
    SELECT product, list(customer_id) AS buyers, n
    FROM products_bought JOIN everyone ON true
    GROUP BY product, n
    HAVING count(*) >= 10 AND 100 * count(*) >= n
), grown AS (
    SELECT [product] AS products, buyers, n FROM singles
    UNION ALL
    SELECT list_append(products, product), list_intersect(g.buyers, s.buyers) AS common, s.n
    FROM grown g JOIN singles s ON product > products[-1]
    WHERE len(common) >= 10 AND 100 * len(common) >= s.n
)
SELECT products, len(products)::INTEGER AS set_size, len(buyers) AS num_buyers, len(buyers) / n AS support
FROM grown
WHERE len(products) > 1
