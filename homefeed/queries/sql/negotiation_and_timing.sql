-- uses: clean_sales
SELECT
    county_or_parish,
    year(close_date)::INT AS close_year,
    count(*) AS sale_count,
    median(price_ratio) FILTER (original_list_price > 0) AS median_price_ratio,
    avg((close_price > original_list_price)::INT) FILTER (original_list_price > 0)
        AS over_ask_share,
    median(listing_to_contract_days) AS median_listing_to_contract_days,
    median(contract_to_close_days) AS median_contract_to_close_days
FROM clean_sales
WHERE county_or_parish IS NOT NULL
GROUP BY ALL
