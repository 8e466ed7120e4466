-- Repeated and faulty order messages per day.
SELECT
    (sent_at AT TIME ZONE 'UTC')::DATE AS day,
    count(*) AS num_deliveries,
    count(DISTINCT message_id) AS num_messages,
    count(DISTINCT message_id) FILTER (NOT kept) AS num_without_ids,
    count(DISTINCT message_id) FILTER (amount IS NULL) AS num_bad_amounts,
    count(DISTINCT message_id) FILTER (order_date IS NULL) AS num_bad_dates,
    count(DISTINCT message_id) FILTER (defaulted) AS num_bad_statuses
FROM order_cells
WHERE message_id IS NOT NULL
GROUP BY ALL
