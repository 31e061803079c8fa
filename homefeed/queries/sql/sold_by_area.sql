-- uses: clean_sales
SELECT
    county_or_parish,
    mls_area_major,
    median(close_price) AS median_close_price,
    median(price_per_sq_ft) AS median_price_per_sq_ft,
    avg(days_on_market) AS mean_days_on_market,
    count(*) AS sale_count
FROM clean_sales
WHERE county_or_parish IS NOT NULL AND mls_area_major IS NOT NULL
GROUP BY ALL
