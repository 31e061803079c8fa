-- uses: export_values
SELECT
    file_path, record_no, column_name, feed,
    CASE
        WHEN column_type = 'DOUBLE' AND number IS NULL THEN 'number'
        WHEN column_type = 'BOOLEAN' AND truth IS NULL THEN 'boolean'
        WHEN ends_with(column_name, '_date') AND moment IS NULL THEN 'date'
    END AS expected,
    cell_text
FROM export_values JOIN (DESCRIBE sold_feed) USING (column_name)
WHERE cell_text IS NOT NULL AND expected IS NOT NULL
