-- uses: export_homes
SELECT
    file_path, record_no, listing_key, city,
    texts['postal_code'] AS postal_code,
    texts['list_office_name'] AS list_office_name,
    texts['close_date'] AS close_date,
    close_price,
    numbers['original_list_price'] AS original_list_price,
    living_area,
    truths['cooling_yn'] AS cooling_yn,
    texts['architecture_style'] AS architecture_style,
    texts['public_remarks'] AS public_remarks
FROM export_homes
WHERE feed = 'sold'
