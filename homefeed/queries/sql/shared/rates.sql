SELECT
    date_trunc('month', observation_date)::DATE AS year_month,
    avg(rate_30yr_fixed) FILTER (NOT isnan(rate_30yr_fixed)) AS rate_30yr_fixed,
    count(*) FILTER (NOT isnan(rate_30yr_fixed)) AS week_count
FROM weekly_rates
GROUP BY ALL
