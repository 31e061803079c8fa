-- uses: clean_listings
SELECT
    property_sub_type,
    median(list_price) AS median_list_price,
    median(list_price_per_sq_ft) AS median_list_price_per_sq_ft,
    avg(days_on_market) AS mean_days_on_market,
    count(*) AS active_listings
FROM clean_listings
WHERE property_sub_type IS NOT NULL
GROUP BY ALL
