-- The date forms in use, and the dates that are lost or ambiguous.
WITH dates AS (
    SELECT 'order_date' AS column_name, date_cell, date_shape, order_date AS real_date, order_date AS cleaned
    FROM exported_orders
    UNION ALL
    SELECT 'signup_date', date_cell, date_shape, date_in_any_form, signup_date FROM exported_customers
)
SELECT
    column_name,
    CASE WHEN date_cell IS NULL THEN 'missing' WHEN real_date IS NULL THEN 'unreadable' ELSE date_shape END AS form,
    count(*) AS num_rows,
    count(date_cell) - count(cleaned) AS num_lost,
    count(*) FILTER (
        date_shape <> 'year_first' AND day(real_date) <= 12 AND day(real_date) <> month(real_date)
    ) AS num_ambiguous
FROM dates
GROUP BY ALL
