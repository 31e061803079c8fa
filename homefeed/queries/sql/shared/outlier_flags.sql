-- uses: screened_values
SELECT
    feed,
    listing_key,
    bool_or(flagged AND column_name = 'close_price') AS closeprice_outlier_flag,
    bool_or(flagged AND column_name = 'living_area') AS livingarea_outlier_flag,
    bool_or(flagged AND column_name = 'days_on_market') AS dom_outlier_flag,
    NOT bool_or(flagged) AS kept
FROM screened_values
GROUP BY ALL
