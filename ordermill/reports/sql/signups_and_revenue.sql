-- Sign-ups beside completed revenue per month.
WITH signups AS (
    SELECT strftime(signup_date, '%Y-%m') AS order_year_month, count(*) AS n
    FROM clean_customers
    WHERE signup_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_year_month AS month, coalesce(n, 0) AS num_signups, coalesce(total_revenue, 0) AS total_revenue
FROM signups FULL JOIN monthly_revenue USING (order_year_month)
