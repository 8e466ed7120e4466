-- Each product's fill, and the completed revenue that rests on it.
SELECT
    product, count(*) AS num_rows, count(*) - count(amount) AS num_filled, fill AS fill_amount,
    CASE
        WHEN product_median IS NOT NULL THEN 'product' WHEN fill IS NOT NULL THEN 'overall' ELSE 'none'
    END AS fill_source,
    coalesce(fill * count(*) FILTER (amount IS NULL AND status = 'completed'), 0) AS filled_revenue
FROM filled_orders
WHERE message_id IS NULL
GROUP BY product, fill, product_median
