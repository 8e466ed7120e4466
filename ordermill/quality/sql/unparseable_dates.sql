-- Signup dates that are present but unreadable.
SELECT count(date_cell) - count(signup_date) AS num_unparseable FROM exported_customers
