-- Every cleaned customer as JSON.
SELECT customer_id AS item, to_json(c)::VARCHAR AS record FROM clean_customers c
