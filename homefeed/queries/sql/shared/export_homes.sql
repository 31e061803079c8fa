-- uses: export_records
-- The residential records, with the columns that the jobs test.
SELECT
    *,
    texts['listing_key'] AS listing_key,
    texts['city'] AS city,
    numbers['list_price'] AS list_price,
    numbers['close_price'] AS close_price,
    numbers['living_area'] AS living_area,
    numbers['days_on_market'] AS days_on_market,
    moments['listing_contract_date'] AS listing_contract_date,
    moments['purchase_contract_date'] AS purchase_contract_date,
    moments['close_date'] AS close_date,
    numbers['close_price'] / nullif(numbers['original_list_price'], 0) AS price_ratio
FROM export_records
WHERE texts['property_type'] = 'Residential'
