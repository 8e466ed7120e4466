-- Daily revenue per region with trailing totals.
WITH sold AS (
    SELECT region, order_date AS day, sum(amount::DECIMAL(28, 6)) AS amount
    FROM completed_sales
    WHERE region IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT region, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM sold GROUP BY region
)
SELECT
    region, day, coalesce(amount, 0)::DOUBLE AS revenue,
    coalesce(sum(amount) OVER (PARTITION BY region ORDER BY day ROWS 6 PRECEDING), 0)::DOUBLE AS revenue_7d,
    coalesce(sum(amount) OVER (PARTITION BY region ORDER BY day ROWS 89 PRECEDING), 0)::DOUBLE AS revenue_90d
FROM calendar LEFT JOIN sold USING (region, day)
