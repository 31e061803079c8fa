-- uses: clean_sales
WITH candidates AS (
    SELECT
        sale.listing_key,
        comp.listing_key AS comp_listing_key,
        round(2 * 6371000 * asin(sqrt(greatest(0, least(1,
            sin(radians(comp.latitude - sale.latitude) / 2) ** 2
            + cos(radians(sale.latitude)) * cos(radians(comp.latitude))
                * sin(radians(comp.longitude - sale.longitude) / 2) ** 2
        )))))::BIGINT AS distance_m,
        comp.price_per_sq_ft AS comp_price_per_sq_ft
    FROM clean_sales AS sale JOIN clean_sales AS comp USING (city, property_sub_type)
    WHERE sale.close_date::DATE - comp.close_date::DATE BETWEEN 1 AND 180
)
SELECT
    listing_key,
    (row_number() OVER (PARTITION BY listing_key ORDER BY distance_m, comp_listing_key))::INT
        AS comp_rank,
    comp_listing_key, distance_m, comp_price_per_sq_ft
FROM candidates
QUALIFY comp_rank <= 5
