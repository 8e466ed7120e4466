-- Completed feed orders by the customer's region then and now.
WITH placed AS (
    SELECT amount, past.region AS region_then, latest.region AS region_now
    FROM stream_current_orders o
    LEFT JOIN customer_region_history past
        ON o.customer_id = past.customer_id
        AND coalesce(past.valid_from, '-infinity') <= first_sent_at
        AND coalesce(past.valid_to, 'infinity') > first_sent_at
    LEFT JOIN (SELECT * FROM customer_region_history WHERE valid_to IS NULL) latest
        ON o.customer_id = latest.customer_id
    WHERE status = 'completed'
)
SELECT
    region,
    count(*) FILTER (past) AS orders_then,
    coalesce(sum(amount::DECIMAL(28, 6)) FILTER (past), 0)::DOUBLE AS revenue_then,
    count(*) FILTER (NOT past) AS orders_now,
    coalesce(sum(amount::DECIMAL(28, 6)) FILTER (NOT past), 0)::DOUBLE AS revenue_now
FROM (
    SELECT region_then AS region, amount, true AS past FROM placed
    UNION ALL
    SELECT region_now, amount, false FROM placed
)
GROUP BY region
