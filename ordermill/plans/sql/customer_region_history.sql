-- The versions of each customer's region.
WITH entries AS (
    SELECT customer_id, region, sent_at AS valid_from
    FROM (SELECT * FROM clean_customers UNION ALL BY NAME SELECT * FROM customer_messages)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, sent_at ORDER BY message_id DESC) = 1
), moves AS (
    SELECT *
    FROM entries
    WINDOW line AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER line = 1 OR region IS DISTINCT FROM lag(region) OVER line
)
SELECT
    customer_id, row_number() OVER versions AS version, region,
    valid_from, lead(valid_from) OVER versions AS valid_to
FROM moves
WINDOW versions AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
