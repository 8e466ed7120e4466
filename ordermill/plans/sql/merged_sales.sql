-- Completed orders after the merge, once per catalog listing.
SELECT *
FROM merge_order_updates LEFT JOIN catalog_rows ON product IS NOT DISTINCT FROM product_name
WHERE status = 'completed'
