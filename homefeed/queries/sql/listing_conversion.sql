-- uses: judged
WITH followed AS (
    SELECT
        listing.county_or_parish,
        listing.year_month,
        sale.close_date::DATE - listing.listing_contract_date::DATE AS wait
    FROM judged AS listing LEFT JOIN (FROM judged WHERE feed = 'sold') AS sale USING (listing_key)
    WHERE listing.feed = 'listing' AND listing_key IS NOT NULL
)
SELECT
    county_or_parish,
    year_month,
    count(*) AS listing_count,
    count(wait) AS sold_count,
    count(wait) / count(*) AS sold_share,
    count(*) FILTER (wait BETWEEN 0 AND 90) AS sold_within_90_count,
    median(wait) AS median_days_to_close
FROM followed
WHERE county_or_parish IS NOT NULL AND year_month IS NOT NULL
GROUP BY ALL
