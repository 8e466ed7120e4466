-- Gaps in purchases that reach 91 days after the export has ended.
WITH bought AS (
    SELECT customer_id, order_date FROM completed_orders WHERE order_date IS NOT NULL
    UNION
    SELECT customer_id, order_date FROM stream_clean_orders WHERE status = 'completed' AND order_date IS NOT NULL
), gaps AS (
    SELECT
        customer_id, order_date AS last_order_date, order_date + 91 AS churned_on,
        lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS returned_on
    FROM bought
    WHERE customer_id IS NOT NULL
)
SELECT *
FROM gaps
WHERE coalesce(returned_on > churned_on, true)
    AND coalesce(churned_on > (SELECT max(order_date) FROM completed_orders), true)
    AND churned_on <= (SELECT max(order_date) FROM bought)
