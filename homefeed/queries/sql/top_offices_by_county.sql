-- uses: clean_sales
SELECT
    county_or_parish,
    (
        row_number() OVER (
            PARTITION BY county_or_parish ORDER BY sum(close_price) DESC, list_office_name
        )
    )::INT AS office_rank,
    list_office_name,
    count(*) AS sale_count,
    sum(close_price) AS dollar_volume,
    sum(close_price) / any_value(county_volume) AS volume_share,
    count(*) FILTER (buyer_office_name = list_office_name) AS in_house_count
FROM (
    SELECT *, sum(close_price) OVER (PARTITION BY county_or_parish) AS county_volume
    FROM clean_sales
)
WHERE county_or_parish IS NOT NULL AND list_office_name IS NOT NULL
GROUP BY county_or_parish, list_office_name
QUALIFY office_rank <= 10
