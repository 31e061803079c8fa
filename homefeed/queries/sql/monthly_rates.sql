-- uses: rates
SELECT year_month, rate_30yr_fixed, week_count FROM rates
