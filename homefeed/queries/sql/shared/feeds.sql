-- uses: stored_feeds
-- The same with NaN as null.
SELECT * REPLACE (
    if(isnan(latitude), NULL, latitude) AS latitude,
    if(isnan(longitude), NULL, longitude) AS longitude,
    if(isnan(list_price), NULL, list_price) AS list_price,
    if(isnan(original_list_price), NULL, original_list_price) AS original_list_price,
    if(isnan(close_price), NULL, close_price) AS close_price,
    if(isnan(living_area), NULL, living_area) AS living_area,
    if(isnan(days_on_market), NULL, days_on_market) AS days_on_market,
    if(isnan(bedrooms_total), NULL, bedrooms_total) AS bedrooms_total,
    if(isnan(bathrooms_total_integer), NULL, bathrooms_total_integer) AS bathrooms_total_integer,
    if(isnan(lot_size_acres), NULL, lot_size_acres) AS lot_size_acres,
    if(isnan(lot_size_area), NULL, lot_size_area) AS lot_size_area,
    if(isnan(year_built), NULL, year_built) AS year_built,
    if(isnan(garage_spaces), NULL, garage_spaces) AS garage_spaces,
    if(isnan(parking_total), NULL, parking_total) AS parking_total,
    if(isnan(fireplaces_total), NULL, fireplaces_total) AS fireplaces_total,
    if(isnan(association_fee), NULL, association_fee) AS association_fee,
    if(isnan(concessions_amount), NULL, concessions_amount) AS concessions_amount
)
FROM stored_feeds
