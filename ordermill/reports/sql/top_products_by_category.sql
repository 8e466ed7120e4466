-- The five best-selling products of each month and category.
WITH totals AS (
    SELECT
        order_year_month, category, product,
        coalesce(sum(amount::DECIMAL(28, 6)), 0)::DOUBLE AS total_revenue, count(order_id) AS num_orders
    FROM completed_sales
    WHERE order_year_month IS NOT NULL AND category IS NOT NULL AND product IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_year_month, category,
    row_number() OVER (
        PARTITION BY order_year_month, category ORDER BY round(total_revenue, 4) DESC, product
    )::INTEGER AS position,
    product, total_revenue, num_orders
FROM totals
QUALIFY position <= 5
