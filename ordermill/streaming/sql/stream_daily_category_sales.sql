-- Completed messages per day of sending and category.
SELECT
    (sent_at AT TIME ZONE 'UTC')::DATE AS day, category,
    coalesce(sum(amount::DECIMAL(28, 6)), 0)::DOUBLE AS total_revenue,
    avg(amount) AS average_order_value,
    count(order_id) AS num_orders
FROM stream_clean_orders JOIN catalog_rows ON product IS NOT DISTINCT FROM product_name
WHERE status = 'completed' AND category IS NOT NULL
GROUP BY ALL
