-- uses: null_counts
SELECT
    feed, source_file, column_name,
    count(*) AS row_count,
    sum(missing)::BIGINT AS null_count,
    100 * sum(missing) / count(*) AS null_pct,
    any_value(whole.null_pct) AS feed_null_pct,
    bool_and(missing = 1 AND 10 * whole.present_count >= whole.row_count) AS vanished
FROM presence JOIN null_counts AS whole USING (feed, column_name)
GROUP BY ALL
