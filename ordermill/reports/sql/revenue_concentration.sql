-- Paying customers by rank, with their running share of spend.
WITH ranked AS (
    SELECT
        customer_id, total_spend, total_spend::DECIMAL(28, 4) AS spend,
        row_number() OVER ranks AS position, sum(spend) OVER ranks AS so_far, sum(spend) OVER () AS everything
    FROM customer_spend
    WHERE spend > 0
    WINDOW ranks AS (ORDER BY spend DESC, customer_id)
)
SELECT
    customer_id, total_spend, position, so_far / everything AS running_share,
    CASE
        WHEN (so_far - spend) * 100 < everything * 80 THEN 'A'
        WHEN (so_far - spend) * 100 < everything * 95 THEN 'B'
        ELSE 'C'
    END AS tier
FROM ranked
