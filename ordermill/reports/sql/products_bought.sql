-- Which customer has bought which catalog product.
SELECT DISTINCT customer_id, product
FROM completed_orders
WHERE customer_id IS NOT NULL AND product IN (SELECT product_name FROM catalog_rows)
