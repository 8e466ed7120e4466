-- From completed order revenue to the total of each report.
WITH dropped AS (
    SELECT
        coalesce(sum(amount::DECIMAL(28, 6)) FILTER (order_year_month IS NULL), 0)::DOUBLE AS monthly_revenue,
        coalesce(sum(amount::DECIMAL(28, 6)) FILTER (category IS NULL), 0)::DOUBLE AS category_performance,
        coalesce(sum(amount::DECIMAL(28, 6)) FILTER (region IS NULL), 0)::DOUBLE AS regional_analysis,
        coalesce(sum(amount::DECIMAL(28, 6)) FILTER (customer_id || name || region IS NULL), 0)::DOUBLE
            AS customer_spend
    FROM completed_sales
), reported AS (
    SELECT 'monthly_revenue' AS report, sum(total_revenue) AS total FROM monthly_revenue
    UNION ALL SELECT 'category_performance', sum(total_revenue) FROM category_performance
    UNION ALL SELECT 'regional_analysis', sum(total_revenue) FROM regional_analysis
    UNION ALL SELECT 'customer_spend', sum(total_spend) FROM customer_spend
), overall AS (
    SELECT
        (SELECT coalesce(sum(amount::DECIMAL(28, 6)), 0) FROM completed_orders) AS of_orders,
        (SELECT coalesce(sum(amount::DECIMAL(28, 6)), 0) FROM completed_sales) AS of_sales
)
SELECT
    report, of_orders::DOUBLE AS order_revenue, (of_sales - of_orders)::DOUBLE AS added_by_catalog,
    left_out, coalesce(total, 0) AS report_total
FROM (SELECT * FROM dropped UNPIVOT (left_out FOR report IN (COLUMNS(*))))
    JOIN reported USING (report) JOIN overall ON true
