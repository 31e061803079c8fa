-- uses: feeds
SELECT
    feed_pos,
    export_month,
    nullif(COLUMNS(['listing_key', 'list_office_name', 'city', 'postal_code']), ''),
    latitude,
    list_price,
    pool_private_yn,
    nullif(COLUMNS(['close_date', 'public_remarks']), '')
FROM feeds
WHERE feed = 'listing'
