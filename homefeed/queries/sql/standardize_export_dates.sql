-- uses: export_cells
WITH forms(form_no, date_form, shape) AS (VALUES
    (1, 'yyyy-MM-dd', '\d{4}-\d\d-\d\d'),
    (2, 'yyyy-MM-dd HH:mm:ss', '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'),
    (3, 'yyyy-MM-ddTHH:mm:ss', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d'),
    (4, 'M/d/yyyy', '\d\d?/\d\d?/\d{4}'),
    (5, 'd/M/yyyy', '\d\d?/\d\d?/\d{4}'),
    (6, 'unreadable', NULL)
), fits AS (
    SELECT *, CASE WHEN regexp_full_match(cell_text, shape) AND NOT contains(cell_text, '0000')
        THEN if(
            date_form = 'd/M/yyyy',
            try_strptime(cell_text, '%d/%m/%Y'),
            try_strptime(replace(cell_text, 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %X', '%m/%d/%Y'])
        )
    END AS moment
    FROM export_cells, forms
    WHERE ends_with(column_name, '_date') AND cell_text IS NOT NULL
        AND (moment IS NOT NULL OR shape IS NULL)
)
SELECT
    file_path, column_name, date_form,
    count(*) AS fit_count,
    count(moment) FILTER (form_no = first_fit) AS read_count,
    min(moment) AS earliest,
    max(moment) AS latest
FROM (
    SELECT *, min(form_no) OVER (PARTITION BY file_path, record_no, column_name) AS first_fit
    FROM fits
)
WHERE moment IS NOT NULL OR form_no = first_fit
GROUP BY ALL
