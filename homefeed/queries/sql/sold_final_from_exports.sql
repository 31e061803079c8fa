-- uses: export_final
SELECT
    listing_key, file_path, close_date, close_price, yr_mo, rate_30yr_fixed, price_ratio,
    close_price / living_area AS price_per_sq_ft,
    closeprice_outlier_flag, livingarea_outlier_flag, dom_outlier_flag
FROM export_final
WHERE feed = 'sold'
