-- uses: export_headers
SELECT
    feed,
    column_name,
    count(*) AS files_with,
    any_value(files) - count(*) AS files_without,
    min(place)::INT AS min_position,
    max(place)::INT AS max_position,
    min(file_path) AS first_file,
    max(file_path) AS last_file
FROM export_headers
JOIN (SELECT feed, count(*) AS files FROM export_status WHERE status = 'loaded' GROUP BY ALL)
    USING (feed)
GROUP BY ALL
