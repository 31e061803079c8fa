-- uses: market, rates
SELECT
    listing_key, feed, property_sub_type, county_or_parish, list_price, close_price, days_on_market,
    coalesce(garage_spaces, 0) AS garage_spaces,
    rate_30yr_fixed, price_ratio,
    price_ratio AS close_to_original_list_ratio,
    ppsf, yr_mo, listing_to_contract_days, contract_to_close_days
FROM market LEFT JOIN rates ON rates.year_month = date_trunc('month', listing_contract_date)
