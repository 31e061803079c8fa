-- uses: export_cells
-- Every cell read as each of the three types.
SELECT
    *,
    CASE WHEN regexp_full_match(cell_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(cell_text AS DOUBLE) END AS number,
    CASE lower(cell_text) WHEN 'true' THEN true WHEN 'false' THEN false END AS truth,
    CASE
        WHEN regexp_full_match(cell_text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}')
            AND NOT contains(cell_text, '0000')
        THEN try_strptime(cell_text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])
    END AS moment
FROM export_cells
