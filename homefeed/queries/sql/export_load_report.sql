-- uses: export_cells
SELECT
    file_path, feed, status,
    CASE WHEN status = 'loaded' THEN len(header)::INT END AS column_count,
    CASE WHEN status = 'loaded' THEN record_count END AS record_count,
    CASE WHEN status = 'loaded' THEN coalesce(homes, 0) END AS residential_count
FROM export_status LEFT JOIN (
    SELECT file_path, count(*) AS homes
    FROM export_cells
    WHERE column_name = 'property_type' AND cell_text = 'Residential'
    GROUP BY ALL
) USING (file_path)
