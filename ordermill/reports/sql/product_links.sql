-- Ordered pairs of products with at least three buyers in common.
SELECT a.product, b.product AS other_product, count(*) AS shared_buyers
FROM products_bought a JOIN products_bought b ON a.customer_id = b.customer_id AND a.product <> b.product
GROUP BY ALL
HAVING count(*) >= 3
