-- Distinct orders of any status in each region.
SELECT region, count(DISTINCT order_id) AS num_orders FROM enrich_orders WHERE region IS NOT NULL GROUP BY ALL
