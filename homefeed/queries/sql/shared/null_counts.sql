-- uses: presence
SELECT
    feed,
    column_name,
    replace(lower(column_type), 'varchar', 'string') AS data_type,
    count(*) AS row_count,
    count(*) FILTER (missing = 0) AS present_count,
    count(*) FILTER (missing = 1) AS null_count,
    100 * null_count / row_count AS null_pct
FROM presence JOIN (DESCRIBE sold_feed) USING (column_name)
GROUP BY feed, column_name, column_type
