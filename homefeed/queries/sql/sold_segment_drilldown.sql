-- uses: clean_sales
SELECT
    (3 - bit_count(grouping(county_or_parish, mls_area_major, property_sub_type)))::INT AS depth,
    county_or_parish,
    mls_area_major,
    property_sub_type,
    median(close_price) AS median_close_price,
    median(price_per_sq_ft) AS median_price_per_sq_ft,
    avg(days_on_market) AS mean_days_on_market,
    count(*) AS sale_count
FROM clean_sales
GROUP BY ROLLUP (county_or_parish, mls_area_major, property_sub_type)
HAVING list_count([county_or_parish, mls_area_major, property_sub_type]) = depth AND sale_count > 0
