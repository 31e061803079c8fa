-- uses: clean_sales, clean_listings
-- Price, size and days of every clean record, against the fences of its feed.
SELECT
    *,
    quantile_cont(value, 0.25) OVER (PARTITION BY feed, column_name) AS q1,
    quantile_cont(value, 0.75) OVER (PARTITION BY feed, column_name) AS q3,
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence,
    value IS NULL OR value < lower_fence OR value > upper_fence AS flagged
FROM (
    SELECT
        feed,
        listing_key,
        unnest(['close_price', 'living_area', 'days_on_market']) AS column_name,
        unnest([close_price, living_area, days_on_market]) AS value
    FROM (FROM clean_sales UNION ALL FROM clean_listings)
)
