-- uses: export_records
SELECT
    column_name,
    count(DISTINCT file_path) AS file_count,
    count(record_no) AS record_count,
    count(texts[column_name]) AS present_count,
    count(*) FILTER (texts[column_name] IS DISTINCT FROM texts[column_name[:-3]]) AS differing_count
FROM export_headers LEFT JOIN export_records USING (feed, file_path)
WHERE feed = 'listing' AND column_name LIKE '%.1'
GROUP BY ALL
