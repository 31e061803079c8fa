-- uses: clean_sales
SELECT
    listing_key, listing_contract_date, purchase_contract_date, close_date,
    purchase_contract_date - listing_contract_date AS listing_to_contract,
    close_date - purchase_contract_date AS contract_to_close
FROM clean_sales
