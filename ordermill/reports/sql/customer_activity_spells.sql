-- Each customer's purchases in spells, split wherever more than 91 days pass.
WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM purchases
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 91) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell_no
    FROM gaps
)
SELECT
    customer_id, spell_no, min(order_date) AS first_date, max(order_date) AS last_date, count(*) AS num_purchases,
    coalesce(sum(amount::DECIMAL(28, 6)), 0)::DOUBLE AS revenue
FROM numbered
GROUP BY ALL
