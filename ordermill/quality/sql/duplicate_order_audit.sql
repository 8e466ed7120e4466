-- Order ids with several rows, and the revenue beyond their greatest completed amount.
WITH identified AS (
    SELECT *, CASE WHEN status = 'completed' THEN amount::DECIMAL(28, 6) END AS earned
    FROM clean_orders
    WHERE order_id IS NOT NULL
)
SELECT
    order_id,
    count(*) AS num_rows,
    count(DISTINCT (customer_id, product, round(amount, 4), order_date, status)) AS num_versions,
    list(DISTINCT status ORDER BY status) AS statuses,
    coalesce(sum(earned) - max(earned), 0)::DOUBLE AS excess_revenue
FROM identified
GROUP BY order_id
HAVING count(*) > 1
