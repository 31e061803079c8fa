-- uses: outlier_flags
WITH reached AS (
    SELECT CASE
        WHEN raw.property_type IS DISTINCT FROM 'Residential' THEN 1
        WHEN sale.feed_pos IS NULL THEN 2
        WHEN NOT identified OR sale.close_price IS NULL OR sale.close_date IS NULL THEN 3
        WHEN (sale.close_price > 0 AND sale.living_area > 0 AND counts_fit) IS NOT TRUE THEN 4
        WHEN listed_after_close OR contract_after_close THEN 5
        WHEN NOT located OR NOT is_california THEN 6
        WHEN NOT kept THEN 7
        ELSE 8
    END AS last_stage
    FROM feeds AS raw
    LEFT JOIN (FROM judged LEFT JOIN outlier_flags USING (feed, listing_key)) AS sale
        USING (feed, feed_pos)
    WHERE feed = 'sold'
)
SELECT
    stage_no::INT AS stage_no,
    stage,
    (SELECT count(*) FROM reached WHERE last_stage >= stage_no) AS rows_left,
    (SELECT count(*) FROM reached WHERE last_stage = stage_no - 1) AS rows_removed
FROM unnest([
    'input', 'residential', 'latest', 'required', 'numeric', 'timeline', 'location', 'no_outliers'
]) WITH ORDINALITY AS stages(stage, stage_no)
