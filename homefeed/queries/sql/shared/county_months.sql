-- uses: clean_sales, rates
SELECT
    county_or_parish,
    year_month,
    count(*) AS sale_count,
    sum(close_price) AS dollar_volume,
    median(close_price) AS median_close_price,
    median(price_per_sq_ft) AS median_price_per_sq_ft,
    avg(days_on_market) AS mean_days_on_market,
    rate_30yr_fixed
FROM clean_sales LEFT JOIN rates USING (year_month)
WHERE county_or_parish IS NOT NULL
GROUP BY ALL
