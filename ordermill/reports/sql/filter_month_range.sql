-- The monthly report under four ranges.
SELECT range_name, order_year_month, total_revenue
FROM monthly_revenue JOIN (
    VALUES ('both', '2023-03', '2024-02'), ('from', '2024-07', NULL), ('until', NULL, '2022-06'), ('all', NULL, NULL)
) ranges(range_name, since, until)
    ON (since IS NULL OR order_year_month >= since) AND (until IS NULL OR order_year_month <= until)
