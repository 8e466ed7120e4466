-- Completed orders with a customer and a date.
SELECT * FROM completed_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
