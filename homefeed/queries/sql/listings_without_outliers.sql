-- uses: outlier_flags
SELECT
    listing_key, county_or_parish, list_price, close_price, living_area, days_on_market,
    list_price_per_sq_ft
FROM clean_listings JOIN outlier_flags USING (feed, listing_key)
WHERE kept
