-- uses: stored_feeds
SELECT
    feed_pos, listing_key, source_file, mls_status, list_price, close_price, city, close_date,
    count(*) OVER same_key AS version_count
FROM stored_feeds
WHERE feed = 'listing' AND property_type = 'Residential'
WINDOW same_key AS (PARTITION BY listing_key)
QUALIFY feed_pos = max(feed_pos) OVER same_key
