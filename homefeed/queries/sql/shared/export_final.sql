-- uses: export_homes, rates
-- Each feed's clean records from the raw files, with their rate and outlier flags.
WITH clean AS (
    SELECT
        *,
        date_trunc('month', if(feed = 'sold', close_date, listing_contract_date))::DATE
            AS year_month
    FROM export_homes
    QUALIFY row_number() OVER (
        PARTITION BY feed, listing_key ORDER BY file_path DESC, record_no DESC
    ) = 1
        AND listing_key IS NOT NULL AND city IS NOT NULL AND living_area > 0
        AND numbers['latitude'] != 0
        AND (texts['state_or_province'] IN ('CA', 'California') OR texts['postal_code'] LIKE '9%')
        AND if(
            feed = 'sold',
            close_date IS NOT NULL AND close_price > 0 AND numbers['longitude'] < 0
                AND days_on_market >= 0
                AND numbers['bedrooms_total'] >= 0 AND numbers['bathrooms_total_integer'] >= 0
                AND (
                    greatest(listing_contract_date, purchase_contract_date) > close_date
                ) IS NOT TRUE,
            list_price IS NOT NULL AND numbers['longitude'] BETWEEN -124 AND -114
                AND (
                    days_on_market < 0 OR listing_contract_date > purchase_contract_date
                ) IS NOT TRUE
        )
), quartiles AS (
    SELECT
        feed,
        quantile_cont(close_price, [0.25, 0.75]) AS p,
        quantile_cont(living_area, [0.25, 0.75]) AS a,
        quantile_cont(days_on_market, [0.25, 0.75]) AS d
    FROM clean
    GROUP BY ALL
)
SELECT
    *,
    strftime(year_month, '%Y-%m') AS yr_mo,
    (close_price BETWEEN p[1] - 1.5 * (p[2] - p[1]) AND p[2] + 1.5 * (p[2] - p[1])) IS NOT TRUE
        AS closeprice_outlier_flag,
    (living_area BETWEEN a[1] - 1.5 * (a[2] - a[1]) AND a[2] + 1.5 * (a[2] - a[1])) IS NOT TRUE
        AS livingarea_outlier_flag,
    (days_on_market BETWEEN d[1] - 1.5 * (d[2] - d[1]) AND d[2] + 1.5 * (d[2] - d[1])) IS NOT TRUE
        AS dom_outlier_flag
FROM clean JOIN quartiles USING (feed) LEFT JOIN rates USING (year_month)
