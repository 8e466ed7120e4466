-- Each spend row's position in four sorts. English collation is the Unicode root collation.
WITH keyed AS (
    SELECT *, round(total_spend, 4) AS spend FROM customer_spend
)
SELECT
    * EXCLUDE (spend),
    row_number() OVER (ORDER BY icu_sort_key(name, 'en'), spend DESC, customer_id) AS by_name,
    row_number() OVER (ORDER BY icu_sort_key(region, 'en') DESC, spend DESC, customer_id) AS by_region,
    row_number() OVER (ORDER BY spend, customer_id) AS by_spend,
    row_number() OVER (ORDER BY churned, spend DESC, customer_id) AS by_churned
FROM keyed
