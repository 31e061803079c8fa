-- uses: market
SELECT
    property_sub_type,
    median(list_price) AS median_list_price,
    median(ppsf) AS median_ppsf,
    avg(days_on_market) AS mean_days_on_market
FROM market
WHERE property_sub_type IS NOT NULL
GROUP BY ALL
