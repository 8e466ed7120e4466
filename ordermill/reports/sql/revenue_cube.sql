-- Revenue, orders and buyers by month, region and category, with subtotals.
SELECT
    grouping(order_year_month, region, category)::INTEGER AS rolled_up, order_year_month, region, category,
    coalesce(sum(amount::DECIMAL(28, 6)), 0)::DOUBLE AS total_revenue,
    count(order_id) AS num_orders,
    count(DISTINCT customer_id) AS num_buyers
FROM completed_sales
GROUP BY CUBE (order_year_month, region, category)
HAVING count(*) > 0
