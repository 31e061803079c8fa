-- uses: export_texts
-- The cells of every line that is not empty. The header is record 0.
SELECT
    file_path,
    record_no,
    [
        if(cell LIKE '"%', replace(cell[2:-3], '""', '"'), cell[:-2])
        FOR cell IN regexp_extract_all(rtrim(line, chr(13) || chr(10)) || ',', cell_pattern || ',')
    ] AS cells
FROM (
    SELECT file_path, cell_pattern, unnest(lines) AS line, unnest(range(len(lines))) AS record_no
    FROM (
        SELECT file_path, cell_pattern, [
            line FOR line IN regexp_extract_all(
                content, cell_pattern || '(?:,' || cell_pattern || ')*\r?\n'
            )
            IF NOT regexp_full_match(line, '\r?\n')
        ] AS lines
        FROM export_texts
    )
)
