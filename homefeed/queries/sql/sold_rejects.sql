-- uses: judged
SELECT feed_pos, raw.source_file, raw.listing_key, CASE
    WHEN raw.property_type IS DISTINCT FROM 'Residential' THEN 'not_residential'
    WHEN raw.listing_key IS NULL THEN 'missing_key'
    WHEN sale.feed_pos IS NULL THEN 'superseded'
    WHEN sale.close_price IS NULL OR sale.close_date IS NULL OR sale.city IS NULL
        THEN 'missing_required'
    WHEN (sale.close_price > 0 AND sale.living_area > 0 AND counts_fit) IS NOT TRUE
        THEN 'bad_number'
    WHEN listed_after_close OR contract_after_close THEN 'bad_timeline'
    WHEN NOT located THEN 'bad_coordinates'
    WHEN NOT is_california THEN 'outside_region'
END AS reason
FROM feeds AS raw LEFT JOIN judged AS sale USING (feed, feed_pos)
WHERE feed = 'sold' AND reason IS NOT NULL
