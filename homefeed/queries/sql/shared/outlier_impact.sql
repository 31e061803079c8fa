-- uses: outlier_flags
SELECT
    feed, column_name, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (flagged) AS flagged_count,
    count(*) AS full_count,
    count(*) FILTER (kept) AS kept_count,
    count(*) FILTER (NOT kept) AS removed_count,
    median(value) AS median_before,
    median(value) FILTER (kept) AS median_after
FROM screened_values JOIN outlier_flags USING (feed, listing_key)
GROUP BY ALL
