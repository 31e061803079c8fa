-- uses: export_names
SELECT
    file_path,
    feed,
    (row_number() OVER (PARTITION BY feed ORDER BY file_path) - 1)::INT AS file_ord,
    octet_length(file_bytes) AS size_bytes
FROM export_names
