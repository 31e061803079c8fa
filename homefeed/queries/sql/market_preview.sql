-- uses: market
SELECT
    (row_number() OVER (ORDER BY feed, feed_pos))::INT AS row_no,
    listing_key, property_sub_type, county_or_parish,
    list_price, close_price, price_ratio, ppsf, days_on_market, yr_mo
FROM market
QUALIFY row_no <= 10
