-- uses: export_records
SELECT
    feed,
    date_trunc('month', moments[if(feed = 'sold', 'close_date', 'listing_contract_date')])::DATE
        AS year_month,
    count(*) AS record_count,
    count(DISTINCT file_path) AS file_count,
    count(DISTINCT texts['listing_key']) AS key_count,
    sum(numbers['list_price']) AS list_price_total
FROM export_records
GROUP BY ALL
