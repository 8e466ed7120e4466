-- Every row of the order export (null message_id) and of the order feed, as typed and as read.
WITH typed AS (
    SELECT
        message_id, sent_at,
        order_id AS raw_order_id, customer_id AS raw_customer_id, product AS raw_product,
        amount AS raw_amount, order_date AS raw_date, status AS raw_status,
        CASE WHEN NOT list_contains(markers, order_id) THEN order_id END AS order_id,
        CASE WHEN NOT list_contains(markers, customer_id) THEN customer_id END AS customer_id,
        CASE WHEN NOT list_contains(markers, product) THEN product END AS product,
        CASE WHEN NOT list_contains(markers, amount) THEN amount END AS amount_cell,
        CASE WHEN NOT list_contains(markers, order_date) THEN order_date END AS date_cell,
        CASE WHEN NOT list_contains(markers, status) THEN status END AS status_cell,
        regexp_replace(amount_cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS amount_text,
        regexp_replace(date_cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS date_text,
        lower(regexp_replace(status_cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS spelling
    FROM (SELECT * FROM raw_orders UNION ALL BY NAME SELECT * FROM order_feed) JOIN missing_markers ON true
), shaped AS (
    SELECT
        *,
        CASE
            WHEN contains(date_text, '0000') THEN NULL
            WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?') THEN 'year_first'
            WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}') THEN 'day_first'
            WHEN regexp_full_match(date_text, '\d\d?-\d\d?-\d{4}') THEN 'month_first'
        END AS date_shape,
        CASE
            WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(amount_text AS DOUBLE)
        END AS number
    FROM typed
)
SELECT
    *,
    CASE WHEN isfinite(number) THEN number END AS amount,
    CASE date_shape
        WHEN 'year_first' THEN try_strptime(date_text, '%Y-%m-%d')
        WHEN 'day_first' THEN try_strptime(date_text, '%d/%m/%Y')
        WHEN 'month_first' THEN try_strptime(date_text, '%m-%d-%Y')
    END::DATE AS order_date,
    strftime(order_date, '%Y-%m') AS order_year_month,
    CASE
        WHEN spelling IN ('done', 'complete', 'completed') THEN 'completed'
        WHEN spelling IN ('cancelled', 'canceled') THEN 'cancelled'
        WHEN spelling IN ('refunded', 'refund') THEN 'refunded'
        ELSE 'pending'
    END AS status,
    status = 'pending' AND coalesce(spelling NOT IN ('pending', 'in_progress', 'in progress'), true) AS defaulted,
    order_id IS NOT NULL OR customer_id IS NOT NULL AS kept
FROM shaped
