-- uses: dated
-- Each feed's last residential record per key, the null key included.
SELECT * FROM dated
WHERE property_type = 'Residential'
QUALIFY row_number() OVER (PARTITION BY feed, listing_key ORDER BY feed_pos DESC) = 1
