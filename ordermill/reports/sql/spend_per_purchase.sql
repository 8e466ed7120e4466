-- Each buyer's average purchase.
SELECT customer_id, coalesce(sum(amount::DECIMAL(28, 6)), 0)::DOUBLE / count(*) AS spend_per_purchase
FROM purchases
GROUP BY ALL
