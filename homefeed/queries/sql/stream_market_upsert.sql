-- uses: market
SELECT listing_key, feed, feed_pos, mls_status, list_price, close_price, ppsf, yr_mo FROM market
