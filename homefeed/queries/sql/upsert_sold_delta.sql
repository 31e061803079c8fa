-- uses: stored_feeds
SELECT
    listing_key,
    CASE
        WHEN feed = 'sold' THEN 'kept'
        WHEN bool_or(feed = 'sold') OVER same_key THEN 'replaced'
        ELSE 'inserted'
    END AS merge_action,
    source_file,
    close_date,
    close_price,
    living_area,
    city,
    buyer_office_name,
    builder_name,
    concessions_amount
FROM stored_feeds
WHERE feed != 'listing' AND property_type = 'Residential' AND listing_key IS NOT NULL
WINDOW same_key AS (PARTITION BY listing_key)
QUALIFY row_number() OVER (same_key ORDER BY feed = 'delta' DESC, feed_pos DESC) = 1
