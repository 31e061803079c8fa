-- uses: outlier_flags, rates
SELECT
    listing_key, list_price, close_price, living_area, days_on_market,
    year(year_month)::INT AS year,
    month(year_month)::INT AS month,
    strftime(year_month, '%Y-%m') AS yr_mo,
    rate_30yr_fixed, list_price_per_sq_ft,
    closeprice_outlier_flag, livingarea_outlier_flag, dom_outlier_flag
FROM clean_listings JOIN outlier_flags USING (feed, listing_key) LEFT JOIN rates USING (year_month)
