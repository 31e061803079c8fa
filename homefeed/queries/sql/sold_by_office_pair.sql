-- uses: clean_sales
SELECT
    list_office_name,
    buyer_office_name,
    median(close_price) AS median_close_price,
    median(price_per_sq_ft) AS median_price_per_sq_ft,
    avg(days_on_market) AS mean_days_on_market,
    count(*) AS sale_count
FROM clean_sales
WHERE list_office_name IS NOT NULL AND buyer_office_name IS NOT NULL
GROUP BY ALL
