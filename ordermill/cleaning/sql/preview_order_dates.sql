-- Order dates as typed and as read.
SELECT order_id, date_cell AS order_date, o.order_date AS cleaned FROM exported_orders o
