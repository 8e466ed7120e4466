-- The customers after the feed is merged in, and what changed for each.
WITH winners AS (
    SELECT customer_id, name, email, region, signup_date, is_valid_email
    FROM (SELECT * FROM clean_customers UNION ALL BY NAME SELECT * FROM customer_messages)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY signup_date DESC NULLS FIRST, sent_at DESC NULLS LAST, message_id DESC
    ) = 1
)
SELECT
    w.*,
    CASE
        WHEN c.is_valid_email IS NULL THEN 'inserted' WHEN w IS DISTINCT FROM c THEN 'updated' ELSE 'unchanged'
    END AS change
FROM winners w LEFT JOIN clean_customers c ON w.customer_id IS NOT DISTINCT FROM c.customer_id
