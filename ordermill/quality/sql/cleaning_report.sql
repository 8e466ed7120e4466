-- Rows and nulls of each cleaned column, before and after.
WITH customer_counts AS (
    SELECT count(*) AS rows_after, count(COLUMNS(*)) FROM clean_customers
), order_counts AS (
    SELECT count(*) AS rows_after, count(COLUMNS(*)) FROM clean_orders
), cleaned AS (
    SELECT 'customers' AS dataset, *
    FROM customer_counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (rows_after))))
    UNION ALL
    SELECT 'orders', * FROM order_counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (rows_after))))
)
SELECT
    dataset, column_name, max(num_rows) OVER (PARTITION BY dataset) AS rows_before, rows_after,
    num_missing AS nulls_before, rows_after - filled AS nulls_after,
    if(dataset = 'customers', rows_before - rows_after, 0) AS duplicates_removed
FROM cleaned LEFT JOIN null_profile USING (dataset, column_name)
