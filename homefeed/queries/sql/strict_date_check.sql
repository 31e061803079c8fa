-- uses: dated
WITH cells AS (
    SELECT
        feed, source_file, feed_pos,
        unnest([1, 2, 3, 4]) AS place,
        unnest([
            'close_date',
            'listing_contract_date',
            'purchase_contract_date',
            'contract_status_change_date'
        ]) AS name,
        unnest([
            close_date, listing_contract_date, purchase_contract_date, contract_status_change_date
        ]) AS parsed,
        unnest(sent) AS given
    FROM dated
    WHERE property_type = 'Residential' AND feed != 'delta'
)
SELECT
    feed,
    source_file,
    count(DISTINCT feed_pos) AS row_count,
    count(*) FILTER (bad) AS unreadable_count,
    NOT bool_or(bad) AS file_passes,
    min(feed_pos) FILTER (bad) AS first_bad_pos,
    first(name ORDER BY feed_pos, place) FILTER (bad) AS first_bad_column,
    first(given ORDER BY feed_pos, place) FILTER (bad) AS first_bad_text
FROM (SELECT *, given IS NOT NULL AND parsed IS NULL AS bad FROM cells)
GROUP BY ALL
