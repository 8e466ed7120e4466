-- The cells of the order feed, each message once.
SELECT DISTINCT * FROM order_cells WHERE message_id IS NOT NULL
