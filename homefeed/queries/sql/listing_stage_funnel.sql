-- uses: outlier_flags
WITH reached AS (
    SELECT CASE
        WHEN raw.property_type IS DISTINCT FROM 'Residential' THEN 1
        WHEN listing.feed_pos IS NULL THEN 2
        WHEN NOT identified OR listing.list_price IS NULL OR listing.living_area IS NULL THEN 3
        WHEN negative_days OR listed_after_contract THEN 4
        WHEN NOT located OR NOT is_california THEN 5
        WHEN listing.living_area <= 0 OR listing.longitude NOT BETWEEN -124 AND -114 THEN 6
        WHEN NOT kept THEN 7
        ELSE 8
    END AS last_stage
    FROM feeds AS raw
    LEFT JOIN (FROM judged LEFT JOIN outlier_flags USING (feed, listing_key)) AS listing
        USING (feed, feed_pos)
    WHERE feed = 'listing'
)
SELECT
    stage_no::INT AS stage_no,
    stage,
    (SELECT count(*) FROM reached WHERE last_stage >= stage_no) AS rows_left,
    (SELECT count(*) FROM reached WHERE last_stage = stage_no - 1) AS rows_removed
FROM unnest([
    'input', 'residential', 'latest', 'required', 'timeline', 'location', 'bounds', 'no_outliers'
]) WITH ORDINALITY AS stages(stage, stage_no)
