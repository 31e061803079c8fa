-- uses: clean_sales
SELECT
    floor(latitude * 32)::INT AS lat_cell,
    floor(longitude * 32)::INT AS lon_cell,
    count(*) AS sale_count,
    median(close_price) AS median_close_price,
    median(price_per_sq_ft) AS median_price_per_sq_ft,
    avg(days_on_market) AS mean_days_on_market
FROM clean_sales
WHERE latitude BETWEEN -90 AND 90 AND longitude >= -180
GROUP BY ALL
