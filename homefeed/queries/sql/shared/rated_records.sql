-- uses: dated, rates
SELECT * FROM (
    SELECT
        *,
        date_trunc('month', if(feed = 'sold', close_date, listing_contract_date))::DATE
            AS year_month
    FROM dated
    WHERE property_type = 'Residential' AND feed != 'delta'
) LEFT JOIN rates USING (year_month)
