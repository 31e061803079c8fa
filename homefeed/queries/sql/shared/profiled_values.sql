-- uses: residential
-- The finite values of the charted columns that are at most 90% missing.
WITH cells AS (
    SELECT feed, feed_pos, listing_key, column_name, value
    FROM residential UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        close_price, list_price, original_list_price, living_area, lot_size_acres,
        bedrooms_total, bathrooms_total_integer, days_on_market, year_built
    ))
), charted AS (
    SELECT feed, column_name
    FROM cells
    GROUP BY ALL
    HAVING 10 * count(*) FILTER (isfinite(value)) >= count(*)
)
SELECT * FROM cells SEMI JOIN charted USING (feed, column_name) WHERE isfinite(value)
