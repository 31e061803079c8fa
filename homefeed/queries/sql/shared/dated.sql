-- uses: feeds
-- All records with their dates parsed; the texts are in `sent`.
SELECT
    COLUMNS(lambda name: name NOT LIKE '%\_date' ESCAPE '\'),
    [close_date, listing_contract_date, purchase_contract_date, contract_status_change_date]
        AS sent,
    CASE
        WHEN regexp_full_match(
            COLUMNS('_date$'), '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}'
        )
            AND NOT contains(COLUMNS('_date$'), '0000')
        THEN try_strptime(COLUMNS('_date$'), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])
    END
FROM feeds
