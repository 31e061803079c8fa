-- uses: judged
SELECT
    county_or_parish,
    year_month,
    count(*) FILTER (feed = 'listing') AS new_listings,
    count(*) FILTER (feed = 'sold') AS closed_sales,
    closed_sales / nullif(new_listings, 0) AS sales_per_listing,
    sum(closed_sales) OVER recent / nullif(sum(new_listings) OVER recent, 0) AS sales_per_listing_3m
FROM judged
WHERE feed != 'delta' AND listing_key IS NOT NULL AND county_or_parish IS NOT NULL
    AND year_month IS NOT NULL
GROUP BY county_or_parish, year_month
WINDOW recent AS (
    PARTITION BY county_or_parish ORDER BY year_month RANGE INTERVAL 2 MONTH PRECEDING
)
