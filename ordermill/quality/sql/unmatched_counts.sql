-- Orders without a named customer, and enriched rows without a product id.
SELECT 'customer' AS item, count(*) AS num_orders FROM orders_with_customers WHERE name IS NULL
UNION ALL
SELECT 'product', count(*) FROM enrich_orders WHERE product_id IS NULL
