-- Both feeds and the next sales export, as they are stored.
SELECT 'listing' AS feed, * FROM listing_feed
UNION ALL BY NAME SELECT 'sold' AS feed, * FROM sold_feed
UNION ALL BY NAME SELECT 'delta' AS feed, * FROM sold_delta
