-- uses: judged
SELECT feed_pos, raw.source_file, raw.listing_key, CASE
    WHEN raw.property_type IS DISTINCT FROM 'Residential' THEN 'not_residential'
    WHEN raw.listing_key IS NULL THEN 'missing_key'
    WHEN listing.feed_pos IS NULL THEN 'superseded'
    WHEN NOT identified OR listing.list_price IS NULL OR listing.living_area IS NULL
        THEN 'missing_required'
    WHEN negative_days OR listed_after_contract THEN 'bad_timeline'
    WHEN NOT located THEN 'bad_coordinates'
    WHEN NOT is_california THEN 'outside_region'
    WHEN listing.living_area <= 0 OR listing.longitude NOT BETWEEN -124 AND -114
        THEN 'out_of_bounds'
END AS reason
FROM feeds AS raw LEFT JOIN judged AS listing USING (feed, feed_pos)
WHERE feed = 'listing' AND reason IS NOT NULL
