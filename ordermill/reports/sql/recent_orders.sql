-- Completed orders of the 90 days up to the latest one.
SELECT *, (max(order_date) OVER () - order_date)::INTEGER AS age_days FROM completed_orders QUALIFY age_days <= 90
