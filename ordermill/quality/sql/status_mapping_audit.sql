-- Every status spelling and what it maps to.
SELECT spelling, status, defaulted, count(*) AS num_rows FROM exported_orders GROUP BY ALL
