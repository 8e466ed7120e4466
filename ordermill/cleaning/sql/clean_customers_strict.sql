-- The latest row of each customer under the strict rules.
SELECT *
FROM (
    SELECT
        customer_id, name, email, coalesce(region, 'Unknown') AS region, date_in_any_form AS signup_date,
        is_valid_email AND contains(email, '.') AS is_valid_email
    FROM exported_customers
    WHERE NOT is_header
)
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY signup_date DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST, region DESC
) = 1
