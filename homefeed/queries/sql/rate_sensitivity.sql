-- uses: county_months
SELECT
    county_or_parish,
    count(*) AS month_count,
    CASE WHEN count(*) >= 3 THEN nullif(corr(rate_30yr_fixed, sale_count), 'NaN') END
        AS corr_sale_count,
    CASE WHEN count(*) >= 3 THEN nullif(corr(rate_30yr_fixed, median_price_per_sq_ft), 'NaN') END
        AS corr_price_per_sq_ft,
    CASE WHEN count(*) >= 3 THEN nullif(corr(rate_30yr_fixed, mean_days_on_market), 'NaN') END
        AS corr_days_on_market
FROM county_months
WHERE rate_30yr_fixed IS NOT NULL
GROUP BY ALL
