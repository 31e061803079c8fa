-- uses: export_market, rates
SELECT
    listing_key, file_path, list_price, close_price, rate_30yr_fixed, price_ratio,
    if('close_price' IN (SELECT column_name FROM export_headers), close_price, list_price)
        / living_area AS ppsf,
    strftime(coalesce(close_date, listing_contract_date), '%Y-%m') AS yr_mo,
    floor(date_diff('second', listing_contract_date, purchase_contract_date) / 86400)::BIGINT
        AS listing_to_contract_days,
    floor(date_diff('second', purchase_contract_date, close_date) / 86400)::BIGINT
        AS contract_to_close_days
FROM export_market LEFT JOIN rates ON year_month = date_trunc('month', listing_contract_date)
