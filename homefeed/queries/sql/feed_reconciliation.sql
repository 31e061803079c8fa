-- uses: newest
SELECT
    listing_key,
    CASE
        WHEN listing.feed IS NULL THEN 'sale_without_listing'
        WHEN sale.feed IS NULL AND listing.mls_status = 'Closed' THEN 'closed_without_sale'
        WHEN sale.feed IS NULL THEN NULL
        WHEN listing.mls_status IS DISTINCT FROM 'Closed' THEN 'listing_not_closed'
        WHEN listing.close_price IS DISTINCT FROM sale.close_price THEN 'price_differs'
        WHEN listing.close_date::DATE IS DISTINCT FROM sale.close_date::DATE THEN 'date_differs'
    END AS issue,
    listing.mls_status AS listing_status,
    listing.close_price AS listing_close_price,
    sale.close_price AS sold_close_price,
    listing.close_date::DATE AS listing_close_day,
    sale.close_date::DATE AS sold_close_day
FROM (FROM newest WHERE feed = 'listing') AS listing
FULL JOIN (FROM newest WHERE feed = 'sold') AS sale USING (listing_key)
WHERE listing_key IS NOT NULL AND issue IS NOT NULL
