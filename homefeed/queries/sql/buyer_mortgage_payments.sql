-- uses: clean_sales
WITH weeks AS (
    SELECT observation_date AS day, rate_30yr_fixed AS rate, rate / 1200 AS i
    FROM weekly_rates
    WHERE isfinite(rate) AND rate > 0
)
SELECT
    listing_key, close_price, offer.rate AS offer_rate, closing.rate AS close_rate,
    0.8 * close_price * offer.i / (1 - pow(1 + offer.i, -360)) AS offer_payment,
    0.8 * close_price * closing.i / (1 - pow(1 + closing.i, -360)) AS close_payment
FROM clean_sales
ASOF LEFT JOIN weeks AS offer ON purchase_contract_date::DATE >= offer.day
ASOF LEFT JOIN weeks AS closing ON close_date::DATE >= closing.day
