-- uses: export_values
-- One row per record, with a map from column name to value for each type.
SELECT
    feed, file_path, record_no,
    map_from_entries(list((column_name, cell_text))) AS texts,
    map_from_entries(list((column_name, number))) AS numbers,
    map_from_entries(list((column_name, truth))) AS truths,
    map_from_entries(list((column_name, moment))) AS moments
FROM export_values
GROUP BY ALL
