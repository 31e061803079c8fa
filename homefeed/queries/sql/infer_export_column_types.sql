-- uses: export_values
SELECT
    feed,
    column_name,
    CASE
        WHEN column_name IN ('listing_key', 'postal_code') THEN 'string'
        WHEN count(number) = count(cell_text) THEN 'double'
        WHEN count(truth) = count(cell_text) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(cell_text) AS present_count,
    count(number) AS number_count,
    count(truth) AS boolean_count
FROM export_headers LEFT JOIN export_values USING (feed, file_path, column_name)
GROUP BY feed, column_name
