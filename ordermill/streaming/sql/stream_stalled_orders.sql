-- Orders pending for more than 168 hours.
WITH opened AS (
    SELECT *, min(sent_at) FILTER (status = 'pending') OVER (PARTITION BY order_id) AS opened_at
    FROM order_messages
    WHERE order_id IS NOT NULL
), timelines AS (
    SELECT order_id, opened_at, min(sent_at) FILTER (status <> 'pending' AND sent_at >= opened_at) AS settled_at
    FROM opened
    GROUP BY order_id, opened_at
)
SELECT *
FROM timelines
WHERE coalesce(settled_at, (SELECT max(sent_at) FROM order_feed)) > opened_at + INTERVAL 168 HOUR
