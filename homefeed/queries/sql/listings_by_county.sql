-- uses: clean_listings
SELECT
    county_or_parish,
    median(list_price) AS median_list_price,
    avg(days_on_market) AS mean_days_on_market,
    count(*) AS active_listings
FROM clean_listings
WHERE county_or_parish IS NOT NULL
GROUP BY ALL
