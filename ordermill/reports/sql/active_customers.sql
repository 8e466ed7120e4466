-- Customers with a recent order.
SELECT DISTINCT customer_id FROM recent_orders WHERE customer_id IS NOT NULL
