-- What repeated catalog names add to rows and revenue.
WITH repeated AS (
    SELECT product_name, count(*) AS num_listings, count(DISTINCT category) AS num_categories
    FROM catalog_rows
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT
    product_name, num_listings, num_categories,
    count(status) AS num_order_rows,
    count(status) * (num_listings - 1) AS extra_rows,
    coalesce(sum(amount::DECIMAL(28, 6)) FILTER (status = 'completed'), 0)::DOUBLE
        * (num_listings - 1) AS extra_revenue
FROM repeated LEFT JOIN clean_orders ON product IS NOT DISTINCT FROM product_name
GROUP BY product_name, num_listings, num_categories
