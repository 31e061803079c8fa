-- uses: outlier_flags, rates
SELECT
    listing_key, close_date, close_price, living_area, days_on_market,
    strftime(year_month, '%Y-%m') AS yr_mo,
    rate_30yr_fixed, price_ratio, price_per_sq_ft, listing_to_contract_days, contract_to_close_days,
    closeprice_outlier_flag, livingarea_outlier_flag, dom_outlier_flag
FROM clean_sales JOIN outlier_flags USING (feed, listing_key) LEFT JOIN rates USING (year_month)
