-- uses: residential
WITH priced AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY listing_key ORDER BY feed_pos)
            - row_number() OVER (PARTITION BY listing_key, list_price ORDER BY feed_pos) AS run
    FROM residential
    WHERE feed = 'listing' AND listing_key IS NOT NULL AND list_price > 0
)
SELECT
    listing_key,
    (row_number() OVER runs)::INT AS version_no,
    list_price,
    arg_min(export_month, feed_pos) AS valid_from,
    lead(valid_from) OVER runs AS valid_to,
    list_price - lag(list_price) OVER runs AS price_change,
    count(*) AS record_count
FROM priced
GROUP BY listing_key, list_price, run
WINDOW runs AS (PARTITION BY listing_key ORDER BY min(feed_pos))
