-- The cleaned orders that earn revenue.
SELECT * FROM clean_orders WHERE status = 'completed'
