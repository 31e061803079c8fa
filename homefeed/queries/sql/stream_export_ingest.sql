-- uses: export_homes
SELECT
    feed, listing_key, file_path, record_no,
    texts['mls_status'] AS mls_status,
    list_price, close_price,
    count(*) OVER same_key AS version_count
FROM export_homes
WHERE listing_key IS NOT NULL
WINDOW same_key AS (PARTITION BY feed, listing_key)
QUALIFY row_number() OVER (same_key ORDER BY file_path DESC, record_no DESC) = 1
