-- uses: market
SELECT
    county_or_parish,
    median(list_price) AS median_list_price,
    median(ppsf) AS median_ppsf,
    avg(days_on_market) AS mean_days_on_market
FROM market
WHERE county_or_parish IS NOT NULL
GROUP BY ALL
