-- Raw orders with at least one fault.
SELECT
    raw_order_id AS order_id, raw_customer_id AS customer_id, raw_product AS product,
    raw_amount AS amount, raw_date AS order_date, raw_status AS status, reasons
FROM (
    SELECT *, list_where(
        [
            'no_order_id', 'no_customer_id', 'unknown_customer', 'no_product', 'unknown_product',
            'bad_amount', 'bad_date', 'bad_status'
        ],
        [
            order_id IS NULL,
            customer_id IS NULL,
            customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id),
            product IS NULL,
            product IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_products WHERE product_name = o.product),
            amount IS NULL,
            order_date IS NULL,
            defaulted
        ]
    ) AS reasons
    FROM exported_orders o
)
WHERE len(reasons) > 0
