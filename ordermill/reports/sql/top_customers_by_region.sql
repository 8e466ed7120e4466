-- The ten highest spenders of each region.
SELECT
    *,
    row_number() OVER (PARTITION BY region ORDER BY round(total_spend, 4) DESC, customer_id)::INTEGER AS position,
    coalesce(total_spend / nullif(greatest(sum(total_spend) OVER (PARTITION BY region), 0), 0), 0) AS spend_share
FROM customer_spend
QUALIFY position <= 10
