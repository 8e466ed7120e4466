-- Customers with an id in each region.
SELECT region, count(customer_id) AS num_customers FROM clean_customers WHERE region IS NOT NULL GROUP BY ALL
