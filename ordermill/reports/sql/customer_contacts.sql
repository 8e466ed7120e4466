-- Every customer's name and email address, flagged as churned or not.
SELECT
    customer_id, name, email, is_valid_email,
    NOT coalesce(customer_id IN (SELECT customer_id FROM active_customers), false) AS churned
FROM clean_customers
