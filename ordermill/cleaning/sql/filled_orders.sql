-- Kept rows of the export and the feed, with the export's median that would fill each.
WITH readable AS (
    SELECT product, amount FROM exported_orders WHERE kept AND amount IS NOT NULL
), of_product AS (
    SELECT product, median(amount) AS product_median, count(*) AS num_readable FROM readable GROUP BY product
)
SELECT
    o.*, product_median, num_readable,
    coalesce(product_median, (SELECT median(amount) FROM readable)) AS fill
FROM order_cells o LEFT JOIN of_product m ON o.product = m.product
WHERE kept
