-- uses: export_rows
SELECT
    file_path,
    feed,
    CASE
        WHEN regexp_full_match(content, '[\r\n]*') THEN 'empty'
        WHEN NOT regexp_full_match(content, '(?:' || cell_pattern || '(?:,|\r?\n))*')
            THEN 'open_quote'
        WHEN widest > len(header) THEN 'extra_cells'
        ELSE 'loaded'
    END AS status,
    header,
    record_count
FROM export_texts LEFT JOIN (
    SELECT
        file_path,
        arg_min(cells, record_no) AS header,
        max(len(cells)) AS widest,
        max(record_no) AS record_count
    FROM export_rows
    GROUP BY ALL
) USING (file_path)
