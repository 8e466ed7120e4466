-- Amounts as typed and as read.
SELECT order_id, amount_cell AS amount, o.amount AS cleaned FROM exported_orders o
