-- Signup dates as typed and as read.
SELECT customer_id, date_cell AS signup_date, c.signup_date AS cleaned FROM exported_customers c
