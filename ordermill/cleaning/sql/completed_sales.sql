-- The enriched orders that earn revenue.
SELECT * FROM enrich_orders WHERE status = 'completed'
