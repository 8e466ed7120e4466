-- Customer ids and products on orders that match nothing.
WITH orphans AS (
    SELECT 'customer' AS side, o.customer_id AS key_value, amount, order_date, status
    FROM clean_orders o ANTI JOIN clean_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
    UNION ALL
    SELECT 'product', product, amount, order_date, status
    FROM clean_orders ANTI JOIN catalog_rows ON product IS NOT DISTINCT FROM product_name
)
SELECT
    side, key_value, count(*) AS num_rows,
    coalesce(sum(amount::DECIMAL(28, 6)) FILTER (status = 'completed'), 0)::DOUBLE AS completed_revenue,
    max(order_date) AS last_order_date
FROM orphans
GROUP BY ALL
