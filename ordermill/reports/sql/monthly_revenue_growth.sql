-- The monthly report without gaps, with growth rates and the year to date.
WITH span AS (
    SELECT (min(order_year_month) || '-01')::DATE AS since, (max(order_year_month) || '-01')::DATE AS until
    FROM monthly_revenue
), calendar AS (
    SELECT strftime(unnest(generate_series(since, until, INTERVAL 1 MONTH)), '%Y-%m') AS order_year_month FROM span
), filled AS (
    SELECT order_year_month, coalesce(total_revenue, 0) AS total_revenue
    FROM calendar LEFT JOIN monthly_revenue USING (order_year_month)
)
SELECT
    *,
    total_revenue / nullif(greatest(lag(total_revenue) OVER months, 0), 0) - 1 AS month_growth,
    total_revenue / nullif(greatest(lag(total_revenue, 12) OVER months, 0), 0) - 1 AS year_growth,
    sum(total_revenue) OVER (PARTITION BY order_year_month[:4] ORDER BY order_year_month) AS year_to_date
FROM filled
WINDOW months AS (ORDER BY order_year_month)
