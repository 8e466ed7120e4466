-- Names and regions without padding, with a default for missing regions.
SELECT customer_id, name, coalesce(nullif(region, 'nan'), 'Unknown') AS region FROM preview_trimmed_text
