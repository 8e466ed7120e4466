-- New, retained, returned and lost customers at each month end.
WITH calendar AS (
    SELECT
        unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE AS opens,
        max(order_date) AS latest
    FROM purchases
), month_ends AS (
    SELECT opens, least(last_day(opens), latest) AS as_of FROM calendar
), states AS (
    SELECT
        opens, as_of, customer_id,
        bool_or(order_date >= as_of - 90) AS active,
        bool_or(order_date BETWEEN opens - 91 AND opens - 1) AS was_active,
        min(order_date) >= opens AS is_new
    FROM month_ends JOIN purchases ON order_date <= as_of
    GROUP BY opens, as_of, customer_id
)
SELECT
    strftime(opens, '%Y-%m') AS order_year_month, as_of,
    count(*) FILTER (active) AS num_active,
    count(*) FILTER (active AND is_new) AS num_new,
    count(*) FILTER (active AND was_active) AS num_retained,
    count(*) FILTER (active AND NOT is_new AND NOT was_active) AS num_returned,
    count(*) FILTER (was_active AND NOT active) AS num_lost
FROM states
GROUP BY opens, as_of
