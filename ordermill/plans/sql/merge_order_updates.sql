-- The orders after the feed is merged in.
SELECT o.*, NULL::BIGINT AS message_id FROM clean_orders o ANTI JOIN stream_current_orders USING (order_id)
UNION ALL
SELECT order_id, customer_id, product, amount, order_date, status, order_year_month, message_id
FROM stream_current_orders
