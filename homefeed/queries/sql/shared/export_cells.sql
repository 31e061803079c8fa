-- uses: export_headers
-- One row per record of a sound file and name in its header.
SELECT feed, file_path, record_no, column_name, CASE WHEN cells[place] NOT IN (
    '', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
    'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
) THEN cells[place] END AS cell_text
FROM export_rows JOIN export_headers USING (file_path)
WHERE record_no > 0
