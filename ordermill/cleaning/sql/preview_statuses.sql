-- Statuses as typed and as read.
SELECT order_id, status_cell AS status, o.status AS cleaned FROM exported_orders o
