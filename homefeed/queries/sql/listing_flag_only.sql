-- uses: judged, rates
SELECT
    listing_key, list_price,
    listed_after_contract AS contract_before_listing_flag,
    missing_coords, sentinel_coords, cal_coords,
    year(year_month)::INT AS year,
    month(year_month)::INT AS month,
    strftime(year_month, '%Y-%m') AS yr_mo,
    rate_30yr_fixed
FROM judged LEFT JOIN rates USING (year_month)
WHERE feed = 'listing' AND identified AND list_price > 0 AND living_area > 0 AND counts_fit
    AND (latitude IS NULL OR longitude BETWEEN -124 AND -114)
