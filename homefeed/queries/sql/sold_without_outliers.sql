-- uses: outlier_flags
SELECT
    listing_key,
    county_or_parish,
    close_date,
    close_price,
    living_area,
    days_on_market,
    price_per_sq_ft
FROM clean_sales JOIN outlier_flags USING (feed, listing_key)
WHERE kept
