-- Each order message once, cleaned with the export's medians.
SELECT DISTINCT
    message_id, sent_at, order_id, customer_id, product, coalesce(amount, fill) AS amount, order_date, status,
    order_year_month
FROM filled_orders
WHERE message_id IS NOT NULL
