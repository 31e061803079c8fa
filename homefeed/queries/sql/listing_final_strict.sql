-- uses: clean_listings, rates
SELECT
    listing_key, mls_status, listing_contract_date, list_price, living_area, days_on_market,
    year(year_month)::INT AS year,
    month(year_month)::INT AS month,
    strftime(year_month, '%Y-%m') AS yr_mo,
    rate_30yr_fixed, list_price_per_sq_ft
FROM clean_listings LEFT JOIN rates USING (year_month)
WHERE list_price > 0 AND counts_fit
