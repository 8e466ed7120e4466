-- Each sign-up with the orders sent in the following 168 hours.
SELECT
    s.message_id, s.customer_id, s.sent_at AS signed_up_at,
    count(DISTINCT order_id) AS num_orders, min(o.sent_at) FILTER (order_id IS NOT NULL) AS first_order_at
FROM customer_messages s LEFT JOIN order_messages o
    ON s.customer_id = o.customer_id AND o.sent_at BETWEEN s.sent_at AND s.sent_at + INTERVAL 168 HOUR
WHERE s.customer_id IS NOT NULL AND signup_date = (s.sent_at AT TIME ZONE 'UTC')::DATE
GROUP BY ALL
