-- uses: export_status
SELECT
    file_path, feed, record_count, place,
    concat(
        name, '.' || nullif(row_number() OVER (PARTITION BY file_path, name ORDER BY place) - 1, 0)
    ) AS column_name
FROM (
    SELECT *, unnest(header) AS name, generate_subscripts(header, 1) AS place
    FROM export_status
    WHERE status = 'loaded'
)
