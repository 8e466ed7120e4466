-- Missing and blank cells in each column of the three exports.
WITH cells AS (
    SELECT 'orders' AS dataset, * FROM raw_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', * FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM raw_products UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), names AS (
    SELECT dataset, unnest(header) AS column_name
    FROM (VALUES
        ('orders', ['order_id', 'customer_id', 'product', 'amount', 'order_date', 'status']),
        ('customers', ['customer_id', 'name', 'email', 'region', 'signup_date']),
        ('products', ['product_id', 'product_name', 'category', 'unit_price'])
    ) headers(dataset, header)
)
SELECT
    dataset, column_name,
    count(cells.dataset) AS num_rows,
    count(cells.dataset) FILTER (cell IS NULL OR list_contains(markers, cell)) AS num_missing,
    count(*) FILTER (regexp_full_match(cell, '[\t-\r\x{85}\pZ]+')) AS num_blank
FROM names LEFT JOIN cells USING (dataset, column_name) JOIN missing_markers ON true
GROUP BY dataset, column_name
