-- uses: export_final
SELECT
    listing_key, file_path, list_price, yr_mo, rate_30yr_fixed,
    list_price / living_area AS list_price_per_sq_ft,
    closeprice_outlier_flag, livingarea_outlier_flag, dom_outlier_flag
FROM export_final
WHERE feed = 'listing'
