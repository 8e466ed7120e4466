-- Typed orders with unreadable amounts filled.
SELECT order_id, customer_id, product, coalesce(amount, fill) AS amount, order_date, status, order_year_month
FROM filled_orders
WHERE message_id IS NULL
