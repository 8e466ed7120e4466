-- Completed revenue of each region that has orders.
SELECT region, coalesce(sum(amount::DECIMAL(28, 6)) FILTER (status = 'completed'), 0)::DOUBLE AS total_revenue
FROM enrich_orders
WHERE region IS NOT NULL
GROUP BY ALL
