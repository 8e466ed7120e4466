-- The ten highest spenders after the feed is merged in.
SELECT
    customer_id, name, region,
    coalesce(sum(amount::DECIMAL(28, 6)), 0)::DOUBLE AS total_spend,
    coalesce((SELECT max(order_date) FROM merged_sales) - max(order_date) > 90, true) AS churned
FROM merged_sales JOIN clean_customers USING (customer_id)
WHERE name IS NOT NULL AND region IS NOT NULL
GROUP BY customer_id, name, region
ORDER BY round(total_spend, 4) DESC, customer_id
LIMIT 10
