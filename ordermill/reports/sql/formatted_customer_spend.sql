-- The spend table as display text.
SELECT
    customer_id, name, region, round(total_spend::DECIMAL(28, 8), 2)::VARCHAR AS total_spend,
    if(churned, 'Yes', 'No') AS churned
FROM customer_spend
