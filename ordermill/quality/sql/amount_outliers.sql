-- Readable amounts more than twenty times above or below their product's median.
SELECT
    order_id, customer_id, product, amount, order_date, product_median,
    CASE
        WHEN amount::DECIMAL(28, 6) > 20 * product_median::DECIMAL(28, 6) THEN 'high'
        WHEN 20 * amount::DECIMAL(28, 6) < product_median::DECIMAL(28, 6) THEN 'low'
    END AS direction
FROM filled_orders
WHERE message_id IS NULL AND num_readable >= 10 AND product_median > 0 AND direction IS NOT NULL
