-- uses: residential
SELECT
    feed, feed_pos, listing_key, source_file,
    row_number() OVER (same_key ORDER BY feed_pos) AS occurrence,
    min(feed_pos) OVER same_key AS first_feed_pos,
    feed_pos = max(feed_pos) OVER same_key AS is_last
FROM residential
WINDOW same_key AS (PARTITION BY feed, listing_key)
QUALIFY occurrence > 1
