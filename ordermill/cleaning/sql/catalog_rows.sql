-- The catalog with missing cells as null and numeric prices.
WITH priced AS (
    SELECT *, regexp_replace(unit_price, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS price FROM raw_products
)
SELECT
    CASE WHEN NOT list_contains(markers, product_id) THEN product_id END AS product_id,
    CASE WHEN NOT list_contains(markers, product_name) THEN product_name END AS product_name,
    CASE WHEN NOT list_contains(markers, category) THEN category END AS category,
    CASE
        WHEN regexp_full_match(price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(price AS DOUBLE))
        THEN try_cast(price AS DOUBLE)
    END AS unit_price
FROM priced JOIN missing_markers ON true
