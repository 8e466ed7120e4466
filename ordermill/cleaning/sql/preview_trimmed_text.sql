-- Names and regions without padding.
SELECT customer_id, name_text AS name, region_text AS region FROM exported_customers
