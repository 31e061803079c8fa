-- uses: county_months
SELECT county_or_parish, year_month, sale_count, dollar_volume, mean_days_on_market, rate_30yr_fixed
FROM county_months
