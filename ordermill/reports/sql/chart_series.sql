-- The points of the revenue and category charts.
SELECT chart, row_number() OVER (PARTITION BY chart ORDER BY label) AS position, label, value
FROM (
    SELECT 'revenue' AS chart, order_year_month AS label, total_revenue AS value FROM monthly_revenue
    UNION ALL
    SELECT 'category', category, total_revenue FROM category_performance
)
