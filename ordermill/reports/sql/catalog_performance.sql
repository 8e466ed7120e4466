-- Every catalog name's sales against its list price.
WITH listed AS (
    SELECT product_name, max(unit_price) AS list_price FROM catalog_rows WHERE product_name IS NOT NULL GROUP BY ALL
)
SELECT
    product_name, list_price,
    count(product) AS num_sales,
    coalesce(sum(amount::DECIMAL(28, 6)), 0)::DOUBLE AS revenue,
    median(amount) AS median_amount,
    CASE WHEN list_price > 0 THEN median_amount / list_price END AS price_ratio,
    max(order_date) AS last_sold,
    coalesce((SELECT max(order_date) FROM completed_orders) - max(order_date) > 90, true) AS dormant
FROM listed LEFT JOIN completed_orders ON product = product_name
GROUP BY product_name, list_price
