-- Order dates as typed, and their months.
SELECT order_id, date_cell AS order_date, order_year_month AS cleaned FROM exported_orders
