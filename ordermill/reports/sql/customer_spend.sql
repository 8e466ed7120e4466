-- Spend and churn flag of every named buyer with a region.
SELECT
    customer_id, name, region,
    coalesce(sum(amount::DECIMAL(28, 6)), 0)::DOUBLE AS total_spend,
    customer_id NOT IN (SELECT customer_id FROM active_customers) AS churned
FROM completed_sales
WHERE customer_id IS NOT NULL AND name IS NOT NULL AND region IS NOT NULL
GROUP BY customer_id, name, region
