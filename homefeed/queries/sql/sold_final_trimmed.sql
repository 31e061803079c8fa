-- uses: judged, rates
WITH valid AS (
    SELECT
        *,
        quantile_cont(close_price, 0.25) OVER () AS q1,
        quantile_cont(close_price, 0.75) OVER () AS q3
    FROM judged
    WHERE feed = 'sold' AND identified AND close_date IS NOT NULL
        AND close_price > 0 AND living_area > 0 AND counts_fit
        AND NOT listed_after_contract AND NOT contract_after_close AND located AND is_california
)
SELECT
    listing_key, close_date, close_price, living_area,
    strftime(year_month, '%Y-%m') AS yr_mo,
    rate_30yr_fixed, price_ratio, price_per_sq_ft, listing_to_contract_days, contract_to_close_days
FROM valid LEFT JOIN rates USING (year_month)
WHERE close_price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
