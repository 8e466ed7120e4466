-- Customers with several rows, and where the rows disagree.
SELECT
    customer_id,
    count(*) AS num_rows,
    count(DISTINCT (name, email, region, signup_date)) AS num_versions,
    list_where(
        ['name', 'email', 'region', 'signup_date'],
        [
            count(DISTINCT [name]) > 1, count(DISTINCT [email]) > 1,
            count(DISTINCT [region]) > 1, count(DISTINCT [signup_date]) > 1
        ]
    ) AS conflicts,
    bool_or(signup_date IS NULL) AND bool_or(signup_date IS NOT NULL) AS undated_wins
FROM exported_customers
GROUP BY customer_id
HAVING count(*) > 1
