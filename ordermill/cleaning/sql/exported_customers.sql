-- The cells of the customer export.
SELECT * FROM customer_cells WHERE message_id IS NULL
