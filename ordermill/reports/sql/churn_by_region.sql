-- Active, lapsed and never-buying customers per region.
WITH spend AS (
    SELECT customer_id, sum(amount::DECIMAL(28, 6)) AS amount FROM completed_orders GROUP BY ALL
)
SELECT
    region,
    count(*) AS num_customers,
    count(*) FILTER (NOT churned) AS num_active,
    count(last_order_date) FILTER (churned) AS num_lapsed,
    count(*) - count(last_order_date) AS num_never,
    coalesce(num_lapsed / nullif(num_lapsed + num_active, 0), 0) AS lapse_rate,
    coalesce(sum(amount) FILTER (churned AND last_order_date IS NOT NULL), 0)::DOUBLE AS lapsed_revenue
FROM customer_churn_flags LEFT JOIN spend USING (customer_id)
WHERE customer_id IS NOT NULL AND region IS NOT NULL
GROUP BY region
