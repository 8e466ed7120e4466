-- Customers per region after the feed is merged in.
SELECT
    region,
    count(*) AS num_customers,
    count(*) FILTER (is_valid_email) AS num_valid_emails,
    count(*) FILTER (change = 'inserted') AS num_new
FROM merge_customer_updates
WHERE customer_id IS NOT NULL AND region IS NOT NULL
GROUP BY ALL
