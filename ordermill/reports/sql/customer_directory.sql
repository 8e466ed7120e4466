-- All customers in the language order of their names.
SELECT name, region, customer_id
FROM clean_customers
ORDER BY icu_sort_key(name, 'en') NULLS LAST, customer_id NULLS FIRST
