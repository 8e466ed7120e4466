-- Rows, customers and completed revenue of each month of the stored orders.
SELECT
    order_year_month, count(*) AS num_rows, count(DISTINCT customer_id) AS num_customers,
    coalesce(sum(amount::DECIMAL(28, 6)) FILTER (status = 'completed'), 0)::DOUBLE AS completed_revenue
FROM clean_orders
GROUP BY ALL
