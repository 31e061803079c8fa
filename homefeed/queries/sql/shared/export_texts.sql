-- uses: export_names
-- The files decoded from ISO-8859-1, with a line break at the end.
SELECT
    file_path,
    feed,
    concat(
        list_aggr(
            [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(file_bytes), '..')],
            'string_agg',
            ''
        ),
        chr(10)
    ) AS content,
    '(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)' AS cell_pattern
FROM export_names
