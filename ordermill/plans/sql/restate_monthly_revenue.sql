-- Monthly revenue before and after the merge.
WITH restated AS (
    SELECT order_year_month, coalesce(sum(amount::DECIMAL(28, 6)), 0)::DOUBLE AS revenue_after
    FROM merged_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_year_month, total_revenue AS revenue_before, revenue_after,
    CASE
        WHEN total_revenue IS NULL THEN 'added'
        WHEN revenue_after IS NULL THEN 'removed'
        WHEN round(total_revenue, 4) <> round(revenue_after, 4) THEN 'restated'
        ELSE 'unchanged'
    END AS change
FROM monthly_revenue FULL JOIN restated USING (order_year_month)
