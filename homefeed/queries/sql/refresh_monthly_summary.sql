-- uses: clean_sales
WITH corrected AS (
    SELECT * FROM judged
    WHERE feed != 'listing'
    QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY feed = 'delta' DESC) = 1
        AND identified AND close_date IS NOT NULL AND close_price > 0 AND living_area > 0
        AND counts_fit
        AND NOT listed_after_close AND NOT contract_after_close AND located AND is_california
)
SELECT
    county_or_parish,
    year_month,
    count(*) FILTER (is_new) AS sale_count,
    median(close_price) FILTER (is_new) AS median_close_price,
    count(*) FILTER (NOT is_new) AS old_sale_count,
    median(close_price) FILTER (NOT is_new) AS old_median_close_price
FROM (SELECT *, true AS is_new FROM corrected UNION ALL SELECT *, false FROM clean_sales)
WHERE county_or_parish IS NOT NULL
GROUP BY ALL
HAVING sale_count > 0
