-- Raw orders with at least one id, missing cells as null.
SELECT order_id, customer_id, product, amount_cell AS amount, date_cell AS order_date, status_cell AS status
FROM exported_orders
WHERE kept
