-- uses: judged
SELECT
    *,
    price_per_sq_ft AS ppsf,
    strftime(coalesce(close_date, listing_contract_date), '%Y-%m') AS yr_mo
FROM judged
WHERE feed != 'delta'
QUALIFY row_number() OVER (PARTITION BY listing_key ORDER BY feed DESC) = 1
    AND list_price > 0 AND living_area > 0
