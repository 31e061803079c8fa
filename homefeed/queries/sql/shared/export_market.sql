-- uses: export_homes
SELECT * FROM export_homes
QUALIFY row_number() OVER (
    PARTITION BY listing_key ORDER BY feed DESC, file_path DESC, record_no DESC
) = 1
    AND list_price > 0 AND living_area > 0
