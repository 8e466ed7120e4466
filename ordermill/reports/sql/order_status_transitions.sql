-- Pairs of statuses in consecutive messages of an order, and the hours between them.
WITH steps AS (
    SELECT
        lag(status) OVER history AS from_status,
        status AS to_status,
        (epoch_us(sent_at) - epoch_us(lag(sent_at) OVER history)) / 3600e6 AS waited
    FROM order_messages
    WHERE order_id IS NOT NULL
    WINDOW history AS (PARTITION BY order_id ORDER BY sent_at, message_id)
)
SELECT from_status, to_status, count(*) AS num_messages, avg(waited) AS mean_hours, max(waited) AS max_hours
FROM steps
GROUP BY ALL
