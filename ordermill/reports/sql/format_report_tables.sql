-- The text cells of the customer and region panels.
SELECT 'customers' AS panel, customer_id AS item, [name, region, total_spend, churned] AS cells
FROM formatted_customer_spend
WHERE customer_id IN (SELECT customer_id FROM top_customers)
UNION ALL
SELECT 'regions', region, [
    region, num_customers::VARCHAR, num_orders::VARCHAR,
    round(total_revenue::DECIMAL(28, 8), 2)::VARCHAR,
    round(avg_revenue_per_customer::DECIMAL(28, 8), 2)::VARCHAR
]
FROM regional_analysis
