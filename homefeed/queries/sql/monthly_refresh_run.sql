-- uses: export_final, export_market
WITH published AS (
    SELECT
        feed || '_residential' AS table_name,
        listing_key,
        if(feed = 'sold', close_price, list_price) AS price
    FROM export_homes
    UNION ALL SELECT feed || '_final', listing_key, if(feed = 'sold', close_price, list_price)
    FROM export_final
    UNION ALL SELECT 'market', listing_key, list_price FROM export_market
)
SELECT
    table_name,
    count(published.table_name) AS row_count,
    count(DISTINCT listing_key) AS key_count,
    coalesce(sum(price), 0) AS price_total
FROM unnest(['sold_residential', 'listing_residential', 'sold_final', 'listing_final', 'market'])
    AS names(table_name)
LEFT JOIN published USING (table_name)
GROUP BY ALL
