-- uses: rated_records
SELECT
    feed, feed_pos, stored.listing_key,
    if(feed = 'sold', stored.close_price, stored.list_price) AS price,
    year_month, rate_30yr_fixed
FROM rated_records JOIN stored_feeds AS stored USING (feed, feed_pos)
