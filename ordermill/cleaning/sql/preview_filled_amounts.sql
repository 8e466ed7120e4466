-- Amounts after filling, and which of them were filled.
SELECT order_id, product, coalesce(o.amount, fill) AS amount, o.amount IS NULL AS filled
FROM filled_orders o
WHERE message_id IS NULL
