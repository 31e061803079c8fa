-- uses: newest
-- The newest records with the outcome of each test and with their metrics.
SELECT
    *,
    listing_key IS NOT NULL AND city IS NOT NULL AS identified,
    coalesce(days_on_market >= 0 AND bedrooms_total >= 0 AND bathrooms_total_integer >= 0, false)
        AS counts_fit,
    coalesce(latitude != 0 AND longitude < 0, false) AS located,
    coalesce(state_or_province IN ('CA', 'California') OR postal_code LIKE '9%', false)
        AS is_california,
    coalesce(listing_contract_date > close_date, false) AS listed_after_close,
    coalesce(listing_contract_date > purchase_contract_date, false) AS listed_after_contract,
    coalesce(purchase_contract_date > close_date, false) AS contract_after_close,
    coalesce(days_on_market < 0, false) AS negative_days,
    latitude IS NULL OR longitude IS NULL AS missing_coords,
    coalesce(latitude = 0 OR longitude = 0, false) AS sentinel_coords,
    coalesce(longitude > 0, false) AS cal_coords,
    date_trunc('month', if(feed = 'listing', listing_contract_date, close_date))::DATE
        AS year_month,
    close_price / nullif(original_list_price, 0) AS price_ratio,
    close_price / nullif(living_area, 0) AS price_per_sq_ft,
    list_price / nullif(living_area, 0) AS list_price_per_sq_ft,
    floor(date_diff('second', listing_contract_date, purchase_contract_date) / 86400)::BIGINT
        AS listing_to_contract_days,
    floor(date_diff('second', purchase_contract_date, close_date) / 86400)::BIGINT
        AS contract_to_close_days
FROM newest
