-- Email addresses and whether they pass as such.
SELECT customer_id, email_cell AS email, is_valid_email FROM exported_customers
