-- uses: dated
WITH sales AS (
    SELECT
        date_trunc('month', last(close_date ORDER BY feed_pos))::DATE AS year_month,
        min(export_month) AS first_export,
        count(DISTINCT close_price) AS prices
    FROM dated
    WHERE feed = 'sold' AND property_type = 'Residential' AND listing_key IS NOT NULL
    GROUP BY listing_key
)
SELECT
    year_month,
    date_diff('month', year_month, first_export)::INT AS lag_months,
    count(*) AS sale_count,
    count(*) FILTER (prices > 1) AS repriced_count,
    sum(count(*)) OVER (same_month ORDER BY lag_months) / sum(count(*)) OVER same_month
        AS reported_share
FROM sales
WHERE year_month IS NOT NULL
GROUP BY year_month, lag_months
WINDOW same_month AS (PARTITION BY year_month)
