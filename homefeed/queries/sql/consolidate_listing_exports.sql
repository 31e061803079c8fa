-- uses: export_homes
SELECT
    file_path, record_no, listing_key,
    texts['mls_status'] AS mls_status,
    city,
    texts['postal_code'] AS postal_code,
    texts['listing_contract_date'] AS listing_contract_date,
    list_price,
    numbers['list_price.1'] AS list_price_1,
    living_area,
    truths['heating_yn'] AS heating_yn,
    texts['public_remarks'] AS public_remarks
FROM export_homes
WHERE feed = 'listing'
