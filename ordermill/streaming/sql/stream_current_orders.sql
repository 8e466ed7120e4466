-- The latest message of each order.
SELECT *, min(sent_at) OVER same_order AS first_sent_at, count(*) OVER same_order AS num_messages
FROM stream_clean_orders
WINDOW same_order AS (PARTITION BY order_id, CASE WHEN order_id IS NULL THEN message_id END)
QUALIFY row_number() OVER (same_order ORDER BY sent_at DESC, message_id DESC) = 1
