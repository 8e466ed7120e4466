-- The latest row of each customer, an undated one counting as latest.
SELECT customer_id, name, email, region, signup_date, is_valid_email
FROM exported_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY signup_date DESC NULLS FIRST, name DESC NULLS LAST, email DESC NULLS LAST, region DESC NULLS LAST
) = 1
