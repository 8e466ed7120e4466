-- Every order with the columns of each of its catalog listings.
SELECT * FROM clean_orders LEFT JOIN catalog_rows ON product IS NOT DISTINCT FROM product_name
