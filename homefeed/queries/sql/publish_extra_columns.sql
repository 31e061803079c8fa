-- uses: export_final, export_market
WITH jobs(table_name, feed) AS (VALUES
    ('sold_final', 'sold'), ('listing_final', 'listing'), ('market', 'sold'), ('market', 'listing')
), published AS (
    SELECT feed || '_final' AS table_name, file_path, record_no FROM export_final
    UNION ALL SELECT 'market', file_path, record_no FROM export_market
), home_counts AS (
    SELECT feed, count(*) AS homes FROM export_homes GROUP BY feed
), cells AS (
    SELECT
        table_name, column_name, homes, cell_text, number, truth,
        export_homes.texts IS NOT NULL AS is_home,
        published.record_no IS NOT NULL AS is_published
    FROM jobs JOIN export_headers USING (feed)
    ANTI JOIN (DESCRIBE sold_feed) USING (column_name)
    LEFT JOIN home_counts USING (feed)
    LEFT JOIN export_values USING (file_path, column_name)
    LEFT JOIN export_homes USING (file_path, record_no)
    LEFT JOIN published USING (table_name, file_path, record_no)
    WHERE NOT (table_name = 'listing_final' AND ends_with(column_name, '.1'))
), kept AS (
    SELECT table_name, column_name, CASE count(cell_text)
        WHEN count(number) THEN 'double' WHEN count(truth) THEN 'boolean' ELSE 'string'
    END AS data_type
    FROM cells
    GROUP BY table_name, column_name
    HAVING table_name = 'market' OR 10 * count(cell_text) FILTER (is_home) >= max(ifnull(homes, 0))
)
SELECT
    table_name, column_name, data_type,
    count(cell_text) FILTER (is_published) AS present_count,
    CASE data_type
        WHEN 'double' THEN count(DISTINCT number) FILTER (is_published)
        WHEN 'boolean' THEN count(DISTINCT truth) FILTER (is_published)
        ELSE count(DISTINCT cell_text) FILTER (is_published)
    END AS distinct_count,
    min(number) FILTER (is_published AND data_type = 'double') AS min_value,
    max(number) FILTER (is_published AND data_type = 'double') AS max_value
FROM kept JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, data_type
