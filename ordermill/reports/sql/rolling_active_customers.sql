-- Buyers and active customers on every day.
WITH calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS day FROM purchases
)
SELECT
    day,
    count(DISTINCT customer_id) FILTER (order_date = day) AS num_buyers,
    count(DISTINCT customer_id) AS num_active
FROM calendar LEFT JOIN purchases ON order_date BETWEEN day - 90 AND day
GROUP BY day
