-- uses: market
SELECT
    county_or_parish,
    month_end,
    count(*) AS on_market_count,
    median(list_price) AS median_list_price,
    avg(month_end - listing_contract_date::DATE) AS mean_days_listed
FROM market JOIN (SELECT DISTINCT last_day(export_month) AS month_end FROM listing_feed)
    ON month_end - listing_contract_date::DATE BETWEEN 0 AND floor(days_on_market)
WHERE county_or_parish IS NOT NULL
GROUP BY ALL
