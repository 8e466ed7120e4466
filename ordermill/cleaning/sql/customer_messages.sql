-- The cells of the customer feed, each message once.
SELECT DISTINCT * FROM customer_cells WHERE message_id IS NOT NULL
