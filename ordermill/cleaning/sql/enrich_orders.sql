-- Every order with its customer's columns and those of each of its catalog listings.
SELECT * FROM orders_with_customers LEFT JOIN catalog_rows ON product IS NOT DISTINCT FROM product_name
