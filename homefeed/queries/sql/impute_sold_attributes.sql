-- uses: judged
SELECT
    listing_key,
    coalesce(COLUMNS(['garage_spaces', 'parking_total', 'fireplaces_total']), 0),
    coalesce(COLUMNS(['pool_private_yn', 'view_yn', 'cooling_yn', 'heating_yn']), false),
    coalesce(COLUMNS(['architecture_style', 'heating', 'cooling', 'water_source']), 'Unknown'),
    coalesce(lot_size_area, median(lot_size_area) OVER ()) AS lot_size_area,
    coalesce(year_built, median(year_built) OVER ()) AS year_built
FROM judged
WHERE feed = 'sold' AND identified AND close_price IS NOT NULL AND close_date IS NOT NULL
