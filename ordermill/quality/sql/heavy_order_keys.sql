-- Customers and products on at least half a percent of the raw orders.
SELECT column_name, key_value, count(*) AS approx_rows
FROM (SELECT customer_id, product FROM exported_orders) UNPIVOT (key_value FOR column_name IN (customer_id, product))
GROUP BY ALL
HAVING 200 * count(*) >= (SELECT count(*) FROM raw_orders)
