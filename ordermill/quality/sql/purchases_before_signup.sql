-- Each customer's purchases from before their signup date.
SELECT
    customer_id, signup_date, min(order_date) AS first_purchase, count(*) AS num_purchases,
    coalesce(sum(amount::DECIMAL(28, 6)), 0)::DOUBLE AS revenue
FROM purchases JOIN clean_customers USING (customer_id)
WHERE order_date < signup_date
GROUP BY ALL
