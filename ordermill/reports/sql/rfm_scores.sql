-- Recency, frequency and spend of every buyer, each scored from 1 to 5.
WITH buyers AS (
    SELECT
        customer_id,
        ((SELECT max(order_date) FROM purchases) - max(order_date))::INTEGER AS recency_days,
        count(*) AS frequency,
        coalesce(sum(amount::DECIMAL(28, 6)), 0)::DOUBLE AS monetary
    FROM purchases
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY round(monetary, 4)) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
