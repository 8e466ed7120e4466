-- The cells of the order export.
SELECT * FROM order_cells WHERE message_id IS NULL
