-- Unknown customer ids on orders, and the known id that is equal apart from padding and a trailing ".0".
WITH ids AS (
    SELECT customer_id, true AS known FROM clean_customers UNION SELECT customer_id, false FROM clean_orders
), bared AS (
    SELECT
        *,
        regexp_replace(customer_id, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS stripped,
        nullif(regexp_replace(stripped, '\.0+$', ''), '') AS bare
    FROM ids
)
SELECT key_value AS customer_id, num_rows, completed_revenue, min(meant.customer_id) AS suggested_id
FROM orphan_keys
JOIN bared typed ON key_value = typed.customer_id
LEFT JOIN bared meant ON typed.bare = meant.bare AND meant.known
WHERE side = 'customer'
GROUP BY ALL
