-- Completed revenue per month of the feed's current orders.
SELECT order_year_month, coalesce(sum(amount::DECIMAL(28, 6)), 0)::DOUBLE AS total_revenue
FROM stream_current_orders LEFT JOIN catalog_rows ON product IS NOT DISTINCT FROM product_name
WHERE status = 'completed' AND order_date IS NOT NULL
GROUP BY ALL
