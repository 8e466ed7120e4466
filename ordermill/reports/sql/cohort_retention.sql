-- Buyers and revenue of each signup month in each later month.
WITH members AS (
    SELECT
        customer_id, signup_date, strftime(signup_date, '%Y-%m') AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM clean_customers
    WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
)
SELECT
    cohort_month, date_diff('month', signup_date, order_date)::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS num_buyers,
    num_buyers / cohort_size AS retention,
    coalesce(sum(amount::DECIMAL(28, 6)), 0)::DOUBLE AS revenue
FROM members JOIN purchases USING (customer_id)
WHERE months_since >= 0
GROUP BY cohort_month, months_since, cohort_size
