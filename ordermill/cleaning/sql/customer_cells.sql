-- Every row of the customer export (null message_id) and of the customer feed, as typed and as read.
WITH typed AS (
    SELECT
        message_id, sent_at,
        coalesce(
            customer_id = 'customer_id' AND name = 'name' AND email = 'email' AND region = 'region'
                AND signup_date = 'signup_date',
            false
        ) AS is_header,
        CASE WHEN NOT list_contains(markers, customer_id) THEN customer_id END AS customer_id,
        CASE WHEN NOT list_contains(markers, name) THEN name END AS name_cell,
        CASE WHEN NOT list_contains(markers, email) THEN email END AS email_cell,
        CASE WHEN NOT list_contains(markers, region) THEN region END AS region_cell,
        CASE WHEN NOT list_contains(markers, signup_date) THEN signup_date END AS date_cell,
        regexp_replace(name_cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS name_text,
        lower(regexp_replace(email_cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS email_text,
        regexp_replace(region_cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS region_text,
        regexp_replace(date_cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS date_text,
        markers
    FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_feed) JOIN missing_markers ON true
)
SELECT
    * EXCLUDE (markers),
    CASE WHEN NOT list_contains(markers, name_text) THEN name_text END AS name,
    CASE WHEN NOT list_contains(markers, email_text) THEN email_text END AS email,
    CASE
        WHEN region_text IS NULL OR region_text = 'nan' THEN 'Unknown'
        WHEN NOT list_contains(markers, region_text) THEN region_text
    END AS region,
    CASE
        WHEN contains(date_text, '0000') THEN NULL
        WHEN regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?') THEN 'year_first'
        WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}') THEN 'day_first'
        WHEN regexp_full_match(date_text, '\d\d?-\d\d?-\d{4}') THEN 'month_first'
    END AS date_shape,
    CASE date_shape
        WHEN 'year_first' THEN try_strptime(date_text, '%Y-%m-%d')
        WHEN 'day_first' THEN try_strptime(date_text, '%d/%m/%Y')
        WHEN 'month_first' THEN try_strptime(date_text, '%m-%d-%Y')
    END::DATE AS date_in_any_form,
    CASE WHEN date_shape = 'year_first' THEN date_in_any_form END AS signup_date,
    coalesce(contains(email, '@'), false) AS is_valid_email
FROM typed
