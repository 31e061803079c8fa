-- uses: null_counts
SELECT
    feed,
    row_count,
    count(*)::INT AS columns_before,
    count(*) FILTER (10 * present_count >= row_count)::INT AS columns_after,
    coalesce(
        string_agg(column_name, ',' ORDER BY column_name) FILTER (10 * present_count < row_count),
        ''
    ) AS dropped_columns
FROM null_counts
GROUP BY feed, row_count
