-- Email addresses as typed and as normalised.
SELECT customer_id, email_cell AS email, email_text AS cleaned FROM exported_customers
