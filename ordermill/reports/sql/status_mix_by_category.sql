-- Orders of each status per month and category.
SELECT
    order_year_month, category,
    count(*) FILTER (status = 'completed') AS num_completed,
    count(*) FILTER (status = 'pending') AS num_pending,
    count(*) FILTER (status = 'cancelled') AS num_cancelled,
    count(*) FILTER (status = 'refunded') AS num_refunded,
    num_cancelled / count(*) AS cancel_rate,
    coalesce(num_refunded / nullif(num_completed + num_refunded, 0), 0) AS refund_rate,
    coalesce(sum(amount::DECIMAL(28, 6)) FILTER (status = 'refunded'), 0)::DOUBLE AS refunded_amount
FROM enrich_orders
GROUP BY order_year_month, category
