-- Every customer's last purchase and churn flag.
SELECT
    c.customer_id, region,
    max(order_date) AS last_order_date,
    ((SELECT max(order_date) FROM completed_orders) - max(order_date))::INTEGER AS days_inactive,
    NOT coalesce(c.customer_id IN (SELECT customer_id FROM active_customers), false) AS churned
FROM clean_customers c LEFT JOIN completed_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id, region
