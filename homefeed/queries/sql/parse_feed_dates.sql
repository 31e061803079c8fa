-- uses: dated
SELECT
    feed_pos,
    listing_contract_date,
    purchase_contract_date,
    close_date,
    contract_status_change_date,
    date_trunc('month', close_date)::DATE AS year_month,
    (list_count(sent) - list_count([*COLUMNS('_date$')]))::INT AS unreadable_count
FROM dated
WHERE feed = 'sold'
