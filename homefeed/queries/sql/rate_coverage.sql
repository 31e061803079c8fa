-- uses: rated_records
SELECT
    feed,
    year_month,
    CASE
        WHEN year_month IS NULL THEN 'no_date'
        WHEN week_count IS NULL THEN 'month_absent'
        WHEN week_count = 0 THEN 'rate_missing'
        ELSE 'matched'
    END AS status,
    count(*) AS row_count,
    count(*) - count(rate_30yr_fixed) AS unmatched_count
FROM rated_records
GROUP BY ALL
